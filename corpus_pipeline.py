"""Prepare a document table for training a language model.

The stages run one after the other, each on all documents that the one
before it kept:

1. ``language``: drop documents whose language cannot be told.
2. ``near_duplicates``: keep one document of every group of near copies.
3. ``personal_data``: mask personal data in the texts.
4. ``mix``: drop or repeat documents so that sources reach their weights.
5. ``pack``: pack the documents into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.language import predicted, train
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.ngram_join import jaccard_components
from ledgerline.llm.packing import pack_pieces, token_pieces
from ledgerline.llm.personal_data import masked
from ledgerline.llm.queries import END_ID, MOST_REPEATS, SEQUENCE_TOKENS, SOURCE_WEIGHTS, tokenizer_file
from ledgerline.session import scratch_folder


def _columns(docs: DataFrame) -> list[str]:
    """The columns of ``docs``, quoted."""
    return [f"`{c.replace('`', '``')}`" for c in docs.columns]


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, longer if ``docs`` has such a column already."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters: their language cannot be told."""
    model = train(docs)
    if model is None:  # without labels no language can be told, which says nothing against a text
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = predicted(docs, model)
    return docs.where(found["lang"] != "und")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of every group of near copies.

    Rows are told apart by their place in the table, not by ``doc_id``, so
    copies without an id go too, and of rows that share an id only copies do.
    """
    row = _unused(docs, "row")
    placed = docs.withColumn(row, F.monotonically_increasing_id())
    copies = jaccard_components(placed.select(F.col(row).alias("doc_id"), "text")).where("doc_id != component_id").select(F.col("doc_id").alias(row))
    return placed.join(copies, row, "left_anti").select(*_columns(docs))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by placeholders; ``n_chars`` follows the new text."""
    docs = docs.withColumn("text", masked(docs))
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as the mix of sources says."""
    mixed = mix_sources(docs, SOURCE_WEIGHTS, MOST_REPEATS).where("copies > 0")
    copies, key = _unused(docs, "mix_copies"), _unused(docs, "mix_id")
    taken = mixed.groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(copies))
    return (docs.join(taken, docs["doc_id"].eqNullSafe(taken[key]))
            .withColumn(copies, F.explode(F.sequence(F.lit(1).cast("long"), copies)))
            .select(*_columns(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document, or its pieces, in training sequences."""
    pieces = token_pieces(docs, tokenizer_file(), END_ID, SEQUENCE_TOKENS, with_ids=False).drop("ids")
    return pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [("language", language), ("near_duplicates", near_duplicates), ("personal_data", personal_data), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packed pieces; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
