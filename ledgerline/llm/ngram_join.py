"""Exact Jaccard self-join of documents on word n-grams, with adaptive prefixes.

Two documents can only be alike if the rarest n-grams of both overlap.  With
n-grams in one order, rarest first, documents of similarity t or more share
at least m n-grams among the first ``size - ceil(t * size) + m`` of each, for
any m.  A longer prefix costs more rows but demands more common n-grams, so
each document takes the m that its n-grams' frequencies make cheapest.

The steps:

1. Documents with the same n-gram set become one class.  The same pass
   counts n-grams in a table of fixed size, which gives the order.
2. Prefix n-grams are brought together, and documents that share enough of
   them are candidates.  An n-gram that crowds many documents gives no pairs.
   It only counts as perhaps common: a pair needs so many fewer others.  Where
   that leaves nothing to ask for, documents are linked through the n-gram.
3. Connected candidates form groups.  A group holds every pair that can be
   alike, so exact similarities are computed within groups.  A large group is
   split into chunks of bounded size, and every two chunks meet in some task.
4. Connected similar classes are the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.buffers import text_slices
from ledgerline.llm.components import connected_components
from ledgerline.llm.key_filter import key_filter, may_hold
from ledgerline.llm.words import mixed, ngram_hashes, word_hashes
from ledgerline.session import checkpoint_root, ship_package

#: Counters of n-grams by hash, sent in SLOTS parts.
COUNTERS, SLOTS = 1 << 20, 16
#: The common n-grams that a document can demand, as shares of its own, and the cost of a prefix row in candidates.
DEMANDS, ROW_COST = np.array([0.1, 0.2, 0.3, 0.4]), 0.5
#: An n-gram of more documents gives no pairs.  One counted so much more often than usual is not even brought together.
CROWD, HOT = 32, 2000
#: N-grams and classes in a chunk.
CHUNK_GRAMS, CHUNK_CLASSES = 1 << 19, 1024


def _sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct n-gram hashes) of every text."""
    for at, data, bounds in text_slices(texts):
        grams, edges = ngram_hashes(*word_hashes(data, bounds), n)
        for k in range(len(bounds) - 1):
            yield at + k, np.unique(grams[edges[k]:edges[k + 1]])


def _key(grams: np.ndarray) -> int:
    """One number for a set of n-grams; equal sets have equal ones."""
    return int((mixed(grams).sum() ^ np.uint64(len(grams))).astype(np.int64))


def _prefix(grams: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int]:
    """The n-grams to look up and how many of them a similar document must share."""
    frequency = counts[grams % COUNTERS]
    order = np.lexsort((grams, frequency))
    least = -(-len(grams) * percent // 100)  # common n-grams with any similar document
    demands = np.minimum(np.ceil(DEMANDS * len(grams)).astype(np.int64), least)
    lengths = len(grams) - least + demands
    crowding = np.cumsum(np.maximum(frequency[order] - usual, 0.0))
    best = int(np.argmin(crowding[lengths - 1] / demands + ROW_COST * lengths))
    return grams[order[:lengths[best]]], int(demands[best])


def _runs(values: np.ndarray) -> np.ndarray:
    """The bounds of runs of equal values."""
    return np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]))


def _links(grams: np.ndarray, classes: np.ndarray, demands: np.ndarray) -> Iterator[tuple]:
    """(a, b, crowding n-gram, demand) from rows sorted by n-gram: pairs without n-gram, or crowded ones without b."""
    edges = _runs(grams)
    starts, sizes = edges[:-1], np.diff(edges)
    for size in np.unique(sizes[(sizes > 1) & (sizes <= CROWD)]).tolist():
        at = starts[sizes == size][:, None]
        i, j = np.triu_indices(size, 1)
        a, b = (at + i).ravel(), (at + j).ravel()
        yield classes[a], classes[b], None, np.minimum(demands[a], demands[b])
    crowded = np.repeat(sizes > CROWD, sizes)
    if crowded.any():
        yield classes[crowded], None, grams[crowded], demands[crowded]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of all n-grams, from rows sorted by n-gram and class; hot ones pass as crowded."""
    def pack(columns: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.nulls(len(columns[0]), pa.int64()) if c is None else pa.array(c) for c in columns], ["a", "b", "gram", "demand"])

    held = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        rows, hot = [batch.column(k).to_numpy() for k in range(3)], batch.column(3).to_numpy(zero_copy_only=False)
        if hot.any():
            yield pack((rows[1][hot], None, rows[0][hot], rows[2][hot]))
        rows = [np.concatenate((h, r[~hot])) for h, r in zip(held, rows, strict=True)]
        if not len(rows[0]):
            continue
        new = np.append(True, (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1]))
        rows = [r[new] for r in rows]
        last = _runs(rows[0])[-2]  # this n-gram may go on in the next batch
        if last:
            yield from map(pack, _links(*(r[:last] for r in rows)))
        held = [r[last:] for r in rows]
    if len(held[0]):
        yield from map(pack, _links(*held))


def _similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets have a Jaccard similarity of at least ``percent``."""
    sizes = np.array([len(s) for s in sets])
    _, gram, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[gram] > 1
    gram, owner = (np.cumsum(counts > 1) - 1)[gram[shared]], owner[shared]
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(gram[-1]) + 1 if len(gram) else 0, 2048):
        part = slice(*np.searchsorted(gram, (at, at + 2048)))
        holds = np.zeros((len(sets), min(2048, int(gram[-1]) + 1 - at)), np.float32)
        holds[owner[part], gram[part] - at] = 1
        common += holds @ holds.T
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def _linked(rows: list[tuple], percent: int) -> Iterator[tuple[int, int, int]]:
    """(class, class that it hangs together with, linked documents) for two chunks of a group, or one."""
    rows = list({r["class"]: r for r in rows}.values())
    similar = _similar([np.frombuffer(r["grams"], np.uint64) for r in rows], percent)
    chunk = np.array([r["chunk"] for r in rows])
    if rows[0]["low"] != rows[0]["high"]:
        similar &= chunk[:, None] != chunk  # pairs within a chunk are found where it meets itself
    np.fill_diagonal(similar, False)
    links = similar @ np.array([r["copies"] for r in rows], np.int64)
    label, before = np.arange(len(rows)), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(similar, label, len(rows)).min(1))
    for k in np.flatnonzero(links).tolist():
        yield rows[k]["class"], rows[label[k]]["class"], int(links[k])


def jaccard_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``.  The result has one row per input
    row: ``doc_id``, ``n_grams`` (size of its set), ``n_links`` (documents that it is
    similar to) and ``component_id``, the smallest ``doc_id`` that similar
    pairs lead to.  Texts with fewer than n words have one n-gram, the whole
    text; null texts and texts without words have none, no links, and are
    components of their own.  Repeated rows are similar to each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every document's class, and at the end of a task its n-gram counts."""
        counts, ids = np.zeros(COUNTERS, np.uint32), None
        names = ["doc_id", "n_grams", "class", "slot", "counts"]
        for batch in batches:
            ids, sizes, keys = batch.column("doc_id"), [], []
            for _, grams in _sets(batch.column("text"), n):
                np.add.at(counts, grams % COUNTERS, 1)
                sizes.append(len(grams))
                keys.append(_key(grams) if len(grams) else None)
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())], names)
        if ids is not None:
            parts = [p.tobytes() for p in counts.reshape(SLOTS, -1)]
            yield pa.RecordBatch.from_arrays([pa.nulls(SLOTS, ids.type), pa.nulls(SLOTS, pa.int64()), pa.nulls(SLOTS, pa.int64()),
                                              pa.array(range(SLOTS), pa.int32()), pa.array(parts, pa.binary())], names)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slot, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[slot] = sums.get(slot, 0) + np.frombuffer(part, np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["slot", "counts"])

    classified = docs.mapInArrow(classify, f"doc_id {id_type}, n_grams long, class long, slot int, counts binary").checkpoint()
    counts = np.zeros((SLOTS, COUNTERS // SLOTS), np.int64)
    for slot, part in (classified.where("slot is not null").select("slot", "counts").repartition(SLOTS, "slot")
                       .mapInArrow(add_up, "slot int, counts binary").collect()):
        counts[slot] = np.frombuffer(part, np.int64)
    members = classified.where("slot is null").select("doc_id", "n_grams", "class")
    classes = (members.where("class is not null").groupBy("class")
               .agg(F.min("doc_id").alias("first_id"), F.max("n_grams").alias("size"), F.count(F.lit(1)).alias("copies")).checkpoint())
    order = spark.sparkContext.broadcast(counts.ravel())

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(n-gram, class, demand, whether the n-gram is hot) once per class and task."""
        usual, seen = float(np.median(order.value)), set()
        for batch in batches:
            rows = []
            for row, grams in _sets(batch.column("text"), n):
                if len(grams) and (key := _key(grams)) not in seen:
                    seen.add(key)
                    looked_up, demand = _prefix(grams, order.value, usual, percent)
                    rows.append((looked_up.astype(np.int64), np.full(len(looked_up), key), np.full(len(looked_up), demand), order.value[looked_up % COUNTERS] > usual + HOT))
                if rows and (len(rows) == 500 or row == batch.num_rows - 1):
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], ["gram", "class", "demand", "hot"])
                    rows = []

    # Hot n-grams are spread by class; all others meet.
    shared = (docs.select("text").mapInArrow(prefixes, "gram long, class long, demand long, hot boolean")
              .repartition(F.when(F.col("hot"), F.col("class")).otherwise(F.col("gram"))).sortWithinPartitions("gram", "class")
              .mapInArrow(_candidates, "a long, b long, gram long, demand long")
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"), F.min("demand").alias("demand"), F.collect_set("gram").alias("crowding")).checkpoint())
    # A smaller document may have demanded less; similar ones have at least ``percent`` of the size.
    smallest = F.ceil(F.col("size") * percent / 100)
    lowest = F.least(F.ceil(F.lit(float(DEMANDS[0])) * smallest), F.ceil(smallest * percent / 100))
    crowded = (shared.where("b is null").join(classes.select(F.col("class").alias("a"), lowest.alias("lowest")), "a")
               .select("a", F.least("demand", "lowest").alias("lowest"), "crowding", F.size("crowding").alias("perhaps")))
    perhaps = [crowded.select(F.col("a").alias(x), F.col("perhaps").alias(f"perhaps_{x}")) for x in "ab"]
    pairs = (shared.where("b is not null").join(perhaps[0], "a", "left").join(perhaps[1], "b", "left")
             .where(F.col("common") >= F.col("demand") - F.least(F.coalesce("perhaps_a", F.lit(0)), F.coalesce("perhaps_b", F.lit(0)))).select("a", "b"))
    # Two classes that may share nothing but crowding n-grams share one of the first of them.
    through = (crowded.where("perhaps >= lowest")
               .select("a", F.explode(F.slice(F.array_sort("crowding"), F.lit(1), (F.col("perhaps") - F.col("lowest") + 1).cast("int"))).alias("gram"))
               .select("a", F.xxhash64("gram").alias("b")))

    groups = connected_components(pairs.unionByName(through)).join(classes.withColumnRenamed("class", "node"), "node")
    chunks = groups.groupBy("component").agg(F.ceil(F.greatest(F.sum("size") / CHUNK_GRAMS, F.count(F.lit(1)) / CHUNK_CLASSES)).alias("chunks"))
    groups = (groups.join(chunks, "component")
              .select(F.col("node").alias("class"), "component", "copies", "chunks", F.pmod(F.xxhash64("node"), F.col("chunks")).alias("chunk")).checkpoint())
    wanted = spark.sparkContext.broadcast(key_filter(groups, "class"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            found = {}
            for _, grams in _sets(batch.column("text"), n):
                if len(grams) and may_hold(wanted.value, key := _key(grams)) and key not in seen:
                    seen.add(key)
                    found[key] = grams.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(found.values(), pa.binary())], ["class", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Solve one group after the other; a group's rows stand together."""
        group, rows, found = None, [], []

        def packed() -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) or [(), (), ()]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "links"])

        for batch in batches:
            for row in batch.to_pylist():
                if (row["component"], row["low"], row["high"]) != group:
                    found += _linked(rows, percent) if len(rows) > 1 else ()
                    group, rows = (row["component"], row["low"], row["high"]), []
                rows.append(row)
            yield packed()
        found += _linked(rows, percent) if len(rows) > 1 else ()
        yield packed()

    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    meeting = ["component", "low", "high"]
    similar = (docs.select("text").mapInArrow(sets, "class long, grams binary").join(groups, "class").withColumn("other", other)
               .select("component", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk", "class", "copies", "grams")
               .repartition(*meeting).sortWithinPartitions(*meeting)
               .mapInArrow(compare, "a long, b long, links long").checkpoint())

    degree = similar.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    joined = connected_components(similar.select("a", "b")).withColumnRenamed("node", "class")
    classes = (classes.join(joined, "class", "left").join(degree, "class", "left")
               .select("class", F.coalesce("component", "class").alias("component"), "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = classes.join(first, "component").select("class", "n_links", "component_id")
    return (members.join(labels, "class", "left")
            .select("doc_id", "n_grams", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "doc_id").alias("component_id")))
