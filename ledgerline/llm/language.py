"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes with the
counts of the bytes that followed them.  A text costs a language the bits
that its frozen statistics need to predict every byte: where a context does
not know the next byte, an escape probability is paid and a shorter context
is asked.  The language with the shortest code wins.

The statistics are frozen, so the cost of a byte after a context is a
constant.  All costs stand in one table, and scoring a text is a lookup per
byte, summed over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.buffers import sums_between, text_slices
from ledgerline.session import ship_package

ORDER = 3
#: Symbols of the models: digits, white space and rare bytes share one each.
SYMBOLS = 96
BLANK, DIGIT, OTHER = 0, 1, 2


@dataclass(frozen=True)
class LanguageModel:
    """Frozen code lengths: ``bits[node_of[context], symbol, language]``."""

    languages: tuple[str, ...]
    symbol_of: np.ndarray
    node_of: np.ndarray
    bits: np.ndarray

    def code_lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits per text and language."""
        symbols, context = _symbols_and_contexts(data, bounds, self.symbol_of)
        return sums_between(self.bits[self.node_of[context], symbols], bounds)


def _symbols_and_contexts(data: np.ndarray, bounds: np.ndarray, symbol_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte's symbol and the number of the ``ORDER`` symbols before it; blanks stand before a text."""
    symbols = symbol_of[data]
    context = np.zeros(len(symbols), np.int32)
    for back in range(ORDER, 0, -1):
        before = np.full(len(symbols), BLANK, np.int32)
        before[back:] = symbols[:-back]
        for k in range(back):
            before[np.minimum(bounds[:-1] + k, len(symbols) - 1)] = BLANK
        context = context * SYMBOLS + before
    return symbols, context


def _fold() -> np.ndarray:
    """Bytes with A-Z in lower case, all blanks as a space and all digits as 0."""
    fold = np.arange(256, dtype=np.uint8)
    fold[ord("A"):ord("Z") + 1] += 32
    fold[[*range(9, 14), 32]] = 32
    fold[ord("0"):ord("9") + 1] = ord("0")
    return fold


def _symbol_table(byte_counts: np.ndarray) -> np.ndarray:
    """Own symbols for the most frequent folded bytes."""
    fold = _fold()
    folded = np.bincount(fold, weights=byte_counts, minlength=256)
    folded[[32, ord("0")]] = 0
    table = np.full(256, OTHER, np.uint8)
    common = [b for b in np.argsort(-folded, kind="stable")[:SYMBOLS - 3] if folded[b]]
    table[common] = np.arange(3, 3 + len(common))
    table[32], table[ord("0")] = BLANK, DIGIT
    return table[fold]


def _code_lengths(counts: dict[int, np.ndarray], languages: int, max_contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of all contexts and the bits of every symbol there.

    ``counts[k]`` holds rows of (context of k symbols, symbol, language,
    count).  With n of t bytes in a context of d distinct ones, a symbol has
    probability n / (t + d), and d / (t + d) goes to the shorter context.
    """
    node_of = np.zeros(1, np.int32)
    chance = np.full((1, SYMBOLS, languages), 1 / SYMBOLS)
    nodes = [chance]
    for order in range(ORDER + 1):
        context, symbol, language, n = counts[order]
        parents = np.tile(node_of, SYMBOLS) if order else node_of  # a context without its first symbol
        known, total = np.unique(context, return_inverse=True)
        sizes = np.bincount(total, weights=n)
        kept = np.sort(np.argsort(-sizes, kind="stable")[:max_contexts])
        place = np.full(len(known), -1)
        place[kept] = np.arange(len(kept))
        own = place[total] >= 0
        table = np.zeros((len(kept), SYMBOLS, languages))
        np.add.at(table, (place[total][own], symbol[own], language[own]), n[own])
        seen, kinds = table.sum(1, keepdims=True), (table > 0).sum(1, keepdims=True)
        shorter = np.concatenate(nodes)[parents[known[kept]]]
        escape = np.where(seen > 0, kinds / np.maximum(seen + kinds, 1), 1.0)
        chance = table / np.maximum(seen + kinds, 1) + escape * shorter
        node_of = parents.copy()
        node_of[known[kept]] = sum(map(len, nodes)) + np.arange(len(kept), dtype=np.int32)
        nodes.append(chance)
    return node_of, -np.log2(np.concatenate(nodes)).astype(np.float32)


def train(labelled: DataFrame, docs_per_language: int = 4000, max_contexts: int = 12_000) -> LanguageModel | None:
    """Learn a model from ``text`` and ``lang``.

    It is fitted on a bounded sample: of each language, the
    ``docs_per_language`` texts with the smallest hashes.  ``max_contexts``
    bounds the contexts kept per order.  Rows with a null text or language
    are left out; without any labelled text there is no model.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("key"))
    sizes = labelled.groupBy("lang").count().orderBy("lang").collect()
    if not sizes:
        return None
    languages = tuple(row["lang"] for row in sizes)
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], min(1.0, docs_per_language / row["count"]))])
    chosen = labelled.where(F.pmod("key", F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)).select("lang", "text")
    number = {name: k for k, name in enumerate(languages)}

    def byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            for _, data, _ in text_slices(batch.column("text")):
                total += np.bincount(data, minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], ["byte", "n"])

    found = np.zeros(256)
    for row in chosen.mapInArrow(byte_counts, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        found[row["byte"]] = row["n"]
    symbol_of = _symbol_table(found)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = np.array([number[x] for x in batch.column("lang").to_pylist()], np.int64)
            for at, data, bounds in text_slices(batch.column("text"), 1 << 22):
                symbols, context = _symbols_and_contexts(data, bounds, symbol_of)
                own = np.repeat(language[at:at + len(bounds) - 1], np.diff(bounds))
                grams, n = np.unique((own * SYMBOLS ** ORDER + context) * SYMBOLS + symbols, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    # At most 96^4 grams a language exist; those seen once say little and stay out.
    grams = (chosen.mapInArrow(contexts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .where("n > 1").orderBy(F.desc("n"), "gram").limit(40 * max_contexts).toArrow())
    gram, n = grams["gram"].to_numpy(), grams["n"].to_numpy()
    gram, symbol = np.divmod(gram, SYMBOLS)
    language, context = np.divmod(gram, SYMBOLS ** ORDER)
    counts = {k: (context % SYMBOLS ** k, symbol, language, n) for k in range(ORDER + 1)}
    node_of, bits = _code_lengths(counts, len(languages), max_contexts)
    return LanguageModel(languages, symbol_of, node_of, bits)


def predicted(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> Column:
    """A column (lang, score, bits_per_byte) for the whole text of every row.

    ``score`` is the probability of the language against the others.  A text
    that is null or has no letter is ``und`` with score 0, and so is any text
    when there is no model.
    """
    ship_package(docs.sparkSession)
    undecided = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte"))
    if model is None:
        return undecided
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, bits_per_byte double")
    def predict(texts: pa.Array) -> pa.Array:
        own, parts = shared.value, []
        for _, data, bounds in text_slices(texts):
            bits = own.code_lengths(data, bounds)
            best = bits.argmin(1)
            least = bits.min(1)
            score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
            parts.append((best, score, least / np.maximum(np.diff(bounds), 1)))
        best, score, per_byte = map(np.concatenate, zip(*parts, strict=True)) if parts else (np.zeros(0, int), np.zeros(0), np.zeros(0))
        names = pa.array(own.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(per_byte)], ["lang", "score", "bits_per_byte"])

    return F.when(docs[text].rlike(r"\p{L}"), predict(docs[text])).otherwise(undecided)
