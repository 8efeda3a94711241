"""The nearest strings by edit distance, in blocks of names of similar length.

A pair is measured only where it may matter:

* Names and labels are put in order by their beginnings, by their ends and by
  length.  Each name is measured with the labels next to it in each order.  Once
  these labels stand for ``k`` rows, no label farther than they are can matter:
  that distance is the name's limit.  The more labels there are, the closer are
  the next ones, so limits fall as tables grow.
* Names without a useful limit meet the two blocks of labels closest to them in
  length, and are measured with the labels that share most characters and pairs
  of characters with them.
* Then each name meets the blocks of labels whose lengths are within its limit.
  Labels are measured if length and characters do not put them beyond the limit.

Only a block of names and a block of labels ever meet in one task, and both
are of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.edit_distance import Names, common_bits, distances, least_distances, possible_pairs
from ledgerline.session import checkpoint_root, ship_package

# Names and labels in a block, about.
NAMES, LABELS = 2048, 4096
# Labels next to a name that are measured with it, in each order.
NEXT = 48
# Likely labels measured for a limit, as a multiple of the labels wanted.
MEASURED = 4
# Names whose pairs are measured together.
AT_ONCE = 256
# Tasks that pairs of blocks are dealt to, at most.
MOST_TASKS = 2000
NO_LIMIT = 2 ** 31 - 1


def _blocks(names: DataFrame, name: str, size: int, block: str) -> tuple[DataFrame, int]:
    """Number blocks of about ``size`` names of similar length; returns the rows and how many blocks there may be."""
    names = names.checkpoint()  # read three times: to count, to find the blocks' bounds and to deal them out
    count = -(-names.count() // size) or 1
    ranged = names.repartitionByRange(count, F.char_length(name), name)
    return ranged.withColumn(block, F.spark_partition_id()).checkpoint(), count


def _limits(distance: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """For each row of distances, the one within which labels stand for ``k`` rows; ``NO_LIMIT`` if all stand for fewer."""
    order = np.argsort(distance, axis=1, kind="stable")
    enough = np.take_along_axis(weights, order, axis=1).cumsum(axis=1) >= k
    nearest = np.take_along_axis(distance, order, axis=1)
    return np.where(enough.any(axis=1), nearest[np.arange(len(nearest)), enough.argmax(axis=1)], NO_LIMIT)


def _limits_in_order(queries: DataFrame, labels: DataFrame, k: int, tasks: int) -> DataFrame:
    """A limit for each name, from the labels that stand next to it by beginning, by end and by length."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Labels in the batches beside could only lower a limit.  Each order stands alone, so no label counts twice.
        for part in (batch.filter(pc.equal(batch["by"], by)) for batch in batches for by in batch["by"].unique()):
            is_label = part["weight"].is_valid()
            names, offered = part["name"].filter(pc.invert(is_label)), part.filter(is_label)
            if not len(names) or not offered.num_rows:
                continue
            is_label = is_label.to_numpy(zero_copy_only=False)
            before, order = np.cumsum(is_label)[~is_label], pc.sort_indices(pc.utf8_length(names))
            names, before, width = names.take(order), before[order.to_numpy()], min(NEXT, offered.num_rows)
            near = np.clip(before - width // 2, 0, offered.num_rows - width)[:, None] + np.arange(width)
            distance = distances(Names.of(names.to_pylist()), Names.of(offered["name"].to_pylist()), np.repeat(np.arange(len(names)), width), near.ravel())
            limits = _limits(distance.reshape(near.shape), offered["weight"].to_numpy()[near], k)
            yield pa.RecordBatch.from_arrays([names, pa.array(limits, pa.int32())], ["qname", "limit"])

    both = queries.select(F.col("qname").alias("name"), F.lit(None).cast("long").alias("weight")).unionByName(
        labels.select(F.col("label_name").alias("name"), "weight"))
    orders = F.array(F.col("name"), F.reverse("name"), F.concat(F.lpad(F.char_length("name").cast("string"), 10, "0"), "name"))
    placed = both.select("name", "weight", F.posexplode(orders).alias("by", "place"))
    return (placed.repartitionByRange(tasks, "by", "place").sortWithinPartitions("by", "place").select("by", "name", "weight")
            .mapInArrow(measure, "qname string, limit int").groupBy("qname").agg(F.min("limit").alias("limit")))


def _search(names: pa.Table, labels: pa.Table, k: int, likely_only: bool) -> pa.Table:
    """The ``k`` nearest labels of each name within its limit, as far as this block of labels has them.

    With ``likely_only``, the nearest of those labels that are most like the name in their characters and pairs of them.
    """
    labels = labels.take(pc.sort_indices(pc.utf8_length(labels["label_name"])))
    names = names.take(pc.sort_indices(pc.utf8_length(names["qname"])))
    asked, offered = Names.of(names["qname"].to_pylist()), Names.of(labels["label_name"].to_pylist())
    limits, positions = names["limit"].to_numpy(), labels["first_pos"].to_numpy()
    own, signatures = asked.signatures(), offered.signatures()
    own_sizes, sizes = (np.bitwise_count(x).sum(axis=0).astype(np.int16) for x in (own, signatures))
    measured = min(MEASURED * k, len(positions))
    if likely_only:
        own_pairs, pairs = asked.pair_signatures(), offered.pair_signatures()
    else:
        bits, offered_bits = common_bits(own, signatures)
    found = []
    for start in range(0, len(limits), AT_ONCE):
        batch = np.arange(start, min(start + AT_ONCE, len(limits)))
        if likely_only:
            near = []
            for q in batch:
                least = least_distances(own[:, q], asked.lengths[q], signatures, sizes, offered)
                unlike = 2 * least + np.bitwise_count(pairs ^ own_pairs[:, q, None]).sum(axis=0)
                near.append(np.argpartition(unlike, measured - 1)[:measured])
            left, right = np.repeat(batch, measured), np.concatenate(near)
        else:
            left, right = possible_pairs(asked.lengths[batch], limits[batch], own_sizes[batch], bits[batch], offered.lengths, sizes, offered_bits)
            left += start
        distance = distances(asked, offered, left, right)
        kept = distance <= limits[left]
        left, right, distance = left[kept], right[kept], distance[kept]
        order = np.lexsort((positions[right], distance, left))
        left = left[order]
        best = np.arange(len(left)) - np.searchsorted(left, left) < k
        found.append((left[best], right[order][best], distance[order][best]))
    left, right, distance = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({"qname": names["qname"].take(left), "label_name": labels["label_name"].take(right),
                     "first_pos": labels["first_pos"].take(right), "distance": pa.array(distance, pa.int32())})


def _meet(asked: DataFrame, labels: DataFrame, most: int, k: int, likely_only: bool) -> DataFrame:
    """Search the block of labels that each row of ``asked`` names; at most ``most`` pairs of blocks meet."""
    def search(names: pa.Table, offered: pa.Table) -> pa.Table:
        if names.num_rows and offered.num_rows:
            return _search(names, offered, k, likely_only)
        return pa.table({"qname": pa.array([], pa.string()), "label_name": pa.array([], pa.string()),
                         "first_pos": pa.array([], pa.int64()), "distance": pa.array([], pa.int32())})

    both = ["names_block", "labels_block"]
    # A count given by hand keeps adaptive execution from merging these small
    # but costly partitions.
    tasks = min(most, MOST_TASKS)
    names = asked.select(*both, "qname", "limit").repartition(tasks, *both)
    # Both sides have these columns from the same pairs, so one side gets its own.
    own = [F.col(c).alias(f"of_{c}") for c in both]
    pairs = asked.select(*both).distinct()
    offered = labels.join(F.broadcast(pairs), "labels_block").select(*own, "label_name", "first_pos")
    offered = offered.repartition(tasks, *[f"of_{c}" for c in both])
    return (names.groupBy(*both).cogroup(offered.groupBy(*[f"of_{c}" for c in both]))
            .applyInArrow(search, "qname string, label_name string, first_pos long, distance int"))


def nearest_names(query_names: DataFrame, label_names: DataFrame, k: int, within: int | None = None) -> DataFrame:
    """Per distinct ``qname``, the ``k`` labels first by ``(distance, first_pos)``.

    ``label_names`` holds distinct ``label_name`` and ``first_pos``.  A label
    may stand for several rows, whose number is its ``weight``: labels are left
    out if nearer ones stand for ``k`` rows already.  Null names have no
    distance and take no part.  With ``within``, labels more than that many
    edits away are left out, which makes the search cheaper.
    Returns ``qname, label_name, first_pos, distance``.
    """
    spark = query_names.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    most = NO_LIMIT if within is None else within
    weight = F.col("weight").cast("long") if "weight" in label_names.columns else F.lit(1).cast("long")
    queries, n = _blocks(query_names.where("qname is not null").select("qname").distinct(), "qname", NAMES, "names_block")
    labels, m = _blocks(label_names.where("label_name is not null").select("label_name", F.col("first_pos").cast("long"), weight.alias("weight")),
                        "label_name", LABELS, "labels_block")
    length = F.char_length("label_name")
    label_blocks = labels.groupBy("labels_block").agg(F.min(length).alias("shortest"), F.max(length).alias("longest"), F.avg(length).alias("usual")).checkpoint()

    own = F.char_length("qname")
    limited = (queries.join(_limits_in_order(queries, labels, k, n + m), "qname", "left")
               .withColumn("limit", F.least(F.coalesce("limit", F.lit(NO_LIMIT)), F.lit(most))).checkpoint())
    # Beyond half a name's length, chance alone finds labels.
    unlike = limited.where(F.col("limit") > own / 2)
    usual = unlike.groupBy("names_block").agg(F.avg(own).alias("own"))
    closest = Window.partitionBy("names_block").orderBy(F.abs(F.col("own") - F.col("usual")), "labels_block")
    first = (usual.crossJoin(label_blocks).withColumn("__r", F.row_number().over(closest)).where(F.col("__r") <= 2)
             .select("names_block", "labels_block"))
    likely = _meet(unlike.join(F.broadcast(first), "names_block"), labels, 2 * n, k, likely_only=True)
    lower = likely.groupBy("qname").agg(F.get(F.sort_array(F.collect_list("distance")), F.lit(k - 1)).alias("lower"))
    limited = limited.join(lower, "qname", "left").withColumn("limit", F.least("limit", "lower"))

    # In bigint, as a length and no limit exceed an int.
    limit = F.col("limit").cast("long")
    within_reach = (F.col("longest") >= own - limit) & (F.col("shortest") <= own + limit)
    near = _meet(limited.join(F.broadcast(label_blocks), within_reach).checkpoint(), labels, n * m, k, likely_only=False)
    best = Window.partitionBy("qname").orderBy("distance", "first_pos")
    return near.withColumn("__r", F.row_number().over(best)).where(F.col("__r") <= k).drop("__r")
