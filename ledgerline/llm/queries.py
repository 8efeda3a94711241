"""Corpus queries: each applies one operator to a whole table of the data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.fingerprint import compare_with_next
from ledgerline.llm.infilling import infilled_digests, infilled_pieces
from ledgerline.llm.language import predicted, train
from ledgerline.llm.manifest import build_manifest, climb, row_digest
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.ngram_join import jaccard_components
from ledgerline.llm.packing import pack_pieces, token_pieces
from ledgerline.llm.personal_data import KINDS, personal_spans
from ledgerline.llm.token_counts import count_tokens
from ledgerline.llm.topk_search import top_k
from ledgerline.llm.toxicity import learn_lexicon, toxicity
from ledgerline.llm.warc import read_pages, write_pages
from ledgerline.session import scratch_folder
from ledgerline.sources.tables import read_input

#: Tokens that a training sequence holds, and the id that ends a document.
SEQUENCE_TOKENS, END_ID = 1024, 2
#: Weights that sources get in turn.
SOURCE_WEIGHTS, MOST_REPEATS = (5, 2, 1), 3


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(key: str, divisor: int) -> Column:
    """A fixed split of documents: the checksum of the id, written as text, modulo ``divisor``."""
    return F.crc32(F.col(key).cast("string")) % divisor


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return top_k(read_input(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and how well it recognises an edited text and the next document."""
    return compare_with_next(read_input(spark, data_dir, "documents")).withColumnRenamed("edited_text_sha256", "edited_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = read_input(spark, data_dir, "documents")
    held_out = _remainder("doc_id", 4) == 2
    model = train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predicted(docs, model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.bits_per_byte").alias("bits_per_byte")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few training sequences as possible."""
    pieces = token_pieces(read_input(spark, data_dir, "documents"), tokenizer_file(), END_ID, SEQUENCE_TOKENS)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, places, and a digest of the places of the basic kinds."""
    basic = KINDS[:4]
    found = personal_spans(read_input(spark, data_dir, "documents"))
    places = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    basic_places = F.transform(F.filter("spans", lambda s: s["kind"].isin(*basic)), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in basic]
    return found.select("doc_id", *counts, F.sha2(F.array_join(basic_places, ",").cast("binary"), 256).alias("base_sha256"), F.array_join(places, ",").alias("spans"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document, and whether it is longer than a training sequence."""
    counts = count_tokens(read_input(spark, data_dir, "documents"), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of sources with given weights."""
    mixed = mix_sources(read_input(spark, data_dir, "documents"), SOURCE_WEIGHTS, MOST_REPEATS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def toxic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out from learning."""
    docs = read_input(spark, data_dir, "documents")
    held_out = _remainder("doc_id", 5) == 0
    lexicon = learn_lexicon(docs, read_input(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(docs, lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast(T.IntegerType())))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their five-word shingles."""
    return jaccard_components(read_input(spark, data_dir, "documents")).withColumnRenamed("n_grams", "n_shingles")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training: its form, cuts, and digests of the output and of the restored text."""
    docs = read_input(spark, data_dir, "documents")
    return infilled_digests(infilled_pieces(docs)).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document, checked after the length of every seventh document was changed."""
    docs = read_input(spark, data_dir, "documents")

    def leaf(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.when(_remainder("doc_id", 7) == 0, leaf(F.try_add("n_chars", F.lit(1))))
    manifest = build_manifest(docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("digest"), changed.alias("shown")), "lang", "doc_id")
    digest = {c: F.lower(F.hex(c)) for c in ("digest", "subroot", "proof", "folded")}
    root = F.lit(manifest.root and manifest.root.hex())
    return climb(manifest).select("doc_id", digest["digest"].alias("leaf"), digest["subroot"].alias("subroot"), root.alias("root"),
                                  F.sha2(digest["proof"].cast("binary"), 256).alias("proof_sha256"), digest["folded"].alias("folded_root"), (digest["folded"] == root).alias("verified"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as web archives and read back: each page's record and the digest of its payload."""
    folder = scratch_folder(spark, "archives")
    write_pages(read_input(spark, data_dir, "pages"), folder)
    return read_pages(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "archive")
