"""Mixing sources to target weights by hash thresholds.

Every document gets a fixed pseudo-random number, and a source gives the
documents whose number lies below its threshold.  The threshold that yields
a wanted number of words is found from histograms: words are summed by source
and hash bucket, the bucket in which the budget runs out is split again, and
so on until it holds equal numbers only.  Documents are then kept or repeated
by a filter; nothing is ever sorted by hash.

A target above a source's size repeats all of its documents and takes the
rest by threshold, so a document is taken once more or once less than others
of its source at most.  Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ordering import with_positions
from ledgerline.session import checkpoint_root

#: Each histogram splits a bucket into 2**LEVEL_BITS; all levels together cover a hash.
LEVEL_BITS, HASH_BITS = 12, 60


def word_count(text: Column) -> Column:
    """The number of words between blanks; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _levelled_targets(sources: DataFrame, most_repeats: int) -> DataFrame:
    """Share all words by ``weight``; what a source cannot hold goes to the others by weight again.

    The result is ``target = min(weight * level, most_repeats * source_size)``
    for the one level at which the targets add up to all words.  Each step
    fixes the sources that are full at the last level, so the level rises to
    its end in a few steps.
    """
    full = F.lit(most_repeats) * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, fixed = 0.0, -1
    while True:
        is_full = full <= F.col("weight") * F.lit(level)
        count, held, weight = sources.agg(F.count(F.when(is_full, 1)), F.coalesce(F.sum(F.when(is_full, full)), F.lit(0)), F.sum(F.when(~is_full, F.col("weight")))).first()
        if count == fixed or not weight:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(float(level)), full.cast("double")))
        level, fixed = (total - held) / float(weight), count


def _thresholds(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source, the hash below which its documents have ``wanted`` words, to the nearest document."""
    state = sources.select("source_no", "wanted", F.lit(0).cast("long").alias("threshold"))
    everything = F.lit(1 << HASH_BITS)
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        # Only documents in the bucket where the budget runs out are looked at.
        inside = sizes.join(state, "source_no").where(F.shiftright("hash", shift + LEVEL_BITS) == F.shiftright("threshold", shift + LEVEL_BITS))
        histogram = inside.groupBy("source_no", "wanted", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source_no").orderBy("bucket"))
        boundary = (histogram.withColumn("upto", upto).where(F.col("upto") > F.col("wanted"))
                    .groupBy("source_no").agg(F.min(F.struct("bucket", "words", "upto")).alias("at")).select("source_no", "at.*"))
        left = F.col("wanted") - (F.col("upto") - F.col("words"))
        last = (left >= F.col("words") / 2).cast("long") if shift == 0 else F.lit(0)
        beyond = everything if shift == HASH_BITS - LEVEL_BITS else F.col("threshold")  # the budget covers all
        state = (state.join(boundary, "source_no", "left")
                 .select("source_no", F.coalesce(left, "wanted").alias("wanted"), F.coalesce(F.shiftleft("bucket", shift) + last, beyond).alias("threshold"))
                 .checkpoint())
    return state.select("source_no", "threshold")


def mix_sources(docs: DataFrame, weights: Sequence[float], most_repeats: int = 3) -> DataFrame:
    """Decide how often each document is taken so that sources reach their target shares.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Sources in code
    point order, a null source last, get the ``weights`` in turn, again and
    again.  The mix has as many words as the documents together; no source
    goes beyond ``most_repeats`` times its size, and what is left over goes to
    the others by weight.

    One row comes back per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words of its source) and ``copies``.  A null
    text has size 0.  The choice depends on ``doc_id`` alone: reruns agree,
    rows with the same id go together, and rows without an id are one group.
    """
    checkpoint_root(docs.sparkSession)
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), hashed.alias("hash")).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = with_positions(sources, [F.col("source").asc_nulls_last()], name="source_no", start=0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    targets = _levelled_targets(numbered.withColumn("weight", weight).checkpoint(), most_repeats)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("rounds", F.least(rounds, F.lit(most_repeats)))
               .withColumn("wanted", F.col("target") - F.col("rounds") * F.col("source_size")).withColumnRenamed("source", "name"))
    sizes = (sizes.join(targets.select("name", "source_no"), F.col("source").eqNullSafe(F.col("name")))
             .select("doc_id", "source", "source_no", "size", "hash"))
    chosen = targets.join(_thresholds(sizes, targets), "source_no").select("source_no", "source_size", "target", "rounds", "threshold")
    once_more = ((F.col("hash") < F.col("threshold")) & (F.col("rounds") < most_repeats)).cast("long")
    return sizes.join(chosen, "source_no").select("doc_id", "source", "size", "source_size", "target", (F.col("rounds") + once_more).alias("copies"))
