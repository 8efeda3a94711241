"""Token counts of documents, from counts of their distinct pre-tokens.

The number of tokens of a text is the sum over its pre-tokens, so each
distinct pre-token is encoded once and its count is joined to the
pre-token frequencies of every document; no document's ids are ever built.

Frequent pre-tokens make up nearly all occurrences.  The most frequent ones
of a bounded sample of documents are counted first and joined inside the
tasks that read the texts.  All other pre-tokens go through a shuffled join,
which their rarity keeps free of hot keys.  Every pre-token takes one of the
two ways, so the totals are exact whatever the sample holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.buffers import sums_between
from ledgerline.llm.pretokens import distinct_pretokens, encode_pretokens
from ledgerline.session import ship_package


def _frequent_pieces(docs: DataFrame, path: str, sample_docs: int, pieces: int) -> tuple[list[str], list[int]]:
    """The most frequent pre-tokens of about ``sample_docs`` documents, with their token counts."""
    share = min(1.0, sample_docs / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("text")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, distinct, places, _ in distinct_pretokens(batch.column(0), path):
                yield pa.RecordBatch.from_arrays([distinct, pa.array(np.bincount(places, minlength=len(distinct)))], ["piece", "n"])

    @F.arrow_udf("int")
    def count(piece: pa.Array) -> pa.Array:
        return pa.array(map(len, encode_pretokens(piece, path)), pa.int32())

    top = (sample.mapInArrow(frequencies, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "piece").limit(pieces).select("piece", count("piece")).collect())
    return [r[0] for r in top], [r[1] for r in top]


def count_tokens(docs: DataFrame, tokenizer_path: str, sample_docs: int = 10_000, frequent_pieces: int = 200_000) -> DataFrame:
    """Count the tokens of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The
    result has one row per input row: ``doc_id``, ``n_bytes`` (UTF-8) and
    ``n_tokens``, without begin, end or padding tokens.  A null text counts
    as empty, with 0 bytes and 0 tokens; a null or repeated ``doc_id`` is
    kept as it is.  ``tokenizer_path`` names a byte-level BPE
    ``tokenizer.json`` that every executor can read.

    ``sample_docs`` and ``frequent_pieces`` bound the sample and the lookup
    table of frequent pre-tokens; they change the speed, never the counts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    names, sizes = _frequent_pieces(docs, tokenizer_path, sample_docs, frequent_pieces)
    frequent = spark.sparkContext.broadcast((names, np.array(sizes, np.int64)))

    def looked_up(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each distinct pre-token, 0 where it is not a frequent one; and whether it is."""
        known, tokens = frequent.value
        at = pc.fill_null(pc.index_in(distinct, value_set=pa.array(known, pa.string())), -1).to_numpy()
        return np.where(at >= 0, np.append(tokens, 0)[at], 0), at >= 0

    @F.arrow_udf("long")
    def frequent_tokens(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.int64)
        for at, distinct, places, counts in distinct_pretokens(texts, tokenizer_path):
            bounds = np.append(0, np.cumsum(counts))
            out[at:at + len(counts)] = sums_between(looked_up(distinct)[0][places], bounds)
        return pa.array(out)

    def rare_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(document, rare pre-token, occurrences there, rare pre-tokens there)."""
        for batch in batches:
            for at, distinct, places, counts in distinct_pretokens(batch.column("text"), tokenizer_path):
                rare = ~looked_up(distinct)[1][places]
                row = np.repeat(np.arange(len(counts)), counts)[rare]
                pairs, n = np.unique(row * len(distinct) + places[rare], return_counts=True)
                row, piece = np.divmod(pairs, max(1, len(distinct)))
                kinds = np.bincount(row, minlength=len(counts))[row]
                rows = pa.array(row + at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("text_key").take(rows), distinct.take(pa.array(piece)),
                     pa.array(n.astype(np.int32)), pa.array(kinds.astype(np.int32))],
                    ["doc_id", "text_key", "piece", "n", "kinds"])

    @F.arrow_udf("int")
    def piece_tokens(piece: pa.Array) -> pa.Array:
        return pa.array(map(len, encode_pretokens(piece, tokenizer_path)), pa.int32())

    # Rows with equal id and text share their rare rows, so the sum is divided by the number of such copies.
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    id_type = keyed.schema["doc_id"].dataType.simpleString()
    rare = keyed.mapInArrow(rare_frequencies, f"doc_id {id_type}, text_key long, piece string, n int, kinds int")
    counts = rare.select("piece").distinct().select("piece", piece_tokens("piece").alias("tokens"))
    rare_tokens = (rare.join(counts, "piece").groupBy("doc_id", "text_key")
                   .agg((F.sum(F.col("n").cast("long") * F.col("tokens")) / (F.count(F.lit(1)) / F.first("kinds"))).cast("long").alias("rare_tokens"))
                   .withColumnsRenamed({"doc_id": "rare_id", "text_key": "rare_key"}))
    whole = keyed.select("doc_id", "text_key", F.octet_length("text").cast("long").alias("n_bytes"), frequent_tokens("text").alias("frequent_tokens"))
    return (whole.join(rare_tokens, F.col("doc_id").eqNullSafe(F.col("rare_id")) & (F.col("text_key") == F.col("rare_key")), "left")
            .select("doc_id", "n_bytes", (F.col("frequent_tokens") + F.coalesce("rare_tokens", F.lit(0))).alias("n_tokens")))
