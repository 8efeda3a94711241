"""Exact top-k inner product search with pruning by length.

Vectors are turned into whole numbers, so scores are exact.  The search
follows three bounds, all from the Cauchy-Schwarz inequality:

* Vectors are grouped by length.  A few of the longest give every query a
  first lower limit for its k-th best score, and groups whose length times
  the query's stays below it are never looked at.
* Inside a group, vectors go by descending length in blocks.
* Vectors are rotated onto the singular vectors of the data, which puts most
  of an inner product into the first coordinates.  A partial sum over these,
  plus the product of the remaining lengths, rules a candidate out before its
  exact score is computed.

Only pairs of a block of queries and a block of candidates travel together,
and both have a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root, ship_package

CANDIDATES, QUERIES, SEEDS = 4096, 1024, 2048
#: Groups of lengths per doubling, and the bound of components as whole numbers.
STEPS, LARGEST = 8, 2.0 ** 62
#: The highest score a long can hold.
HIGHEST = 2 ** 63 - 1


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows, filled with zeros to ``width``."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(flat) == width * len(sizes):
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``v``: floor(scale * x) of every component, and its length.

    Vectors that are null or hold null or non-finite components are left
    out, as are those with a component of 2 ** 62 or more after scaling.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    v = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    return (vectors.where("vec_id is not null and embedding is not null").where(finite).select("vec_id", v.alias("v"))
            .withColumn("length", length))


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The singular vectors of all vectors, from the sum of their outer products."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0), width).astype(float)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "x"])

    total = np.zeros(width * width)
    for cell, x in vectors.select("v").mapInArrow(products, "cell long, x double").groupBy("cell").agg(F.sum("x")).collect():
        total[cell] = x
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    return np.lexsort((ids, -scores))[:k]


def _scores(vectors: np.ndarray, query: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Exact inner products; ``reach`` is the product of the lengths, which tells where a long may not do."""
    scores = vectors @ query
    for k in np.flatnonzero(reach >= 2.0 ** 62).tolist():
        exact = sum(a * b for a, b in zip(vectors[k].tolist(), query.tolist(), strict=True))
        scores[k] = max(-HIGHEST, min(exact, HIGHEST))
    return scores


def _search_block(queries: np.ndarray, query_ids: np.ndarray, limits: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  rotation: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query, vector, score) of each query's k best in a block that reach its limit."""
    order = np.argsort(-np.linalg.norm(vectors.astype(float), axis=1), kind="stable")
    vectors, ids, limits = vectors[order], ids[order], limits.astype(float)
    head = max(1, vectors.shape[1] // 4)
    turned, turned_queries = vectors @ rotation, queries @ rotation
    rest = np.linalg.norm(turned[:, head:], axis=1)
    rest_queries = np.linalg.norm(turned_queries[:, head:], axis=1)
    lengths, query_lengths = np.linalg.norm(turned, axis=1), np.linalg.norm(turned_queries, axis=1)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    for at in range(0, len(vectors), 512):
        part = slice(at, at + 512)
        slack = 1e-9 * query_lengths * lengths[at] + 1e-6  # rounding of the rotated products
        alive = np.flatnonzero(query_lengths * lengths[at] + slack >= limits)
        if not len(alive):
            break
        bound = turned_queries[alive, :head] @ turned[part, :head].T + rest_queries[alive, None] * rest[part]
        for q, row in zip(alive.tolist(), bound + slack[alive, None] >= limits[alive, None], strict=True):
            near = np.flatnonzero(row) + at
            near = near[ids[near] != query_ids[q]]
            if len(near):
                scores = np.append(found[q][0], _scores(vectors[near], queries[q], lengths[near] * query_lengths[q]))
                own = np.append(found[q][1], ids[near])
                best = _best(scores, own, k)
                found[q] = scores[best], own[best]
                if len(best) == k:
                    limits[q] = max(limits[q], scores[best[-1]])
    for q, (scores, own) in enumerate(found):
        yield from ((int(query_ids[q]), int(i), int(s)) for s, i in zip(scores, own, strict=True))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k best inner products of every query with all other vectors.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` picks the
    queries.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to smaller ids.  A vector is never matched with rows of its own
    id.  Shorter vectors count as filled up with zeros, repeated rows count
    once, and rows with one id but different vectors stay apart.  Scores
    beyond the range of a long are given as its highest or lowest value.
    See ``whole_vectors`` for the rows that take no part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    level = F.floor(F.log2(F.greatest("length", F.lit(1.0))) * STEPS)
    own = whole_vectors(vectors.withColumn("vec_id", F.col("vec_id").cast("long")), scale).withColumn("level", level)
    width = own.agg(F.max(F.size("v"))).first()[0]
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rotation = _rotation(own, width)

    seeds = own.select("vec_id", "v", "length").distinct().orderBy(F.desc("length"), "vec_id").limit(SEEDS).select("vec_id", "v").toArrow()
    seed_ids, seed_rows = seeds["vec_id"].to_numpy(), _matrix(seeds["v"].combine_chunks(), width).astype(float)

    @F.arrow_udf("double")
    def first_limit(ids: pa.Array, v: pa.Array) -> pa.Array:
        """The k-th best score among the seeds, which no worse vector can enter the result with."""
        if len(seed_ids) <= k or not len(ids):
            return pa.array(np.full(len(ids), -np.inf))
        rows = _matrix(v, width).astype(float)
        scores = np.where(ids.to_numpy()[:, None] == seed_ids, -np.inf, rows @ seed_rows.T)
        rounding = 1e-12 * np.linalg.norm(rows, axis=1) * np.linalg.norm(seed_rows, axis=1).max() + 1
        return pa.array(np.minimum(np.partition(scores, -k, axis=1)[:, -k], float(HIGHEST) * (1 - 1e-12)) - rounding)

    # A few hundred levels at most, however many vectors there are.
    levels = own.groupBy("level").agg(F.max("length").alias("longest"), F.ceil(F.count(F.lit(1)) / CANDIDATES).alias("blocks")).checkpoint()
    candidates = (own.join(F.broadcast(levels), "level").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
                  .groupBy("level", "block").agg(F.collect_set(F.struct("vec_id", "v")).alias("candidates")))

    queries = own.where(is_query).withColumn("limit", first_limit("vec_id", "v"))
    reach = F.when(F.col("length") > 0, F.col("limit") / F.col("length") * (1 - 1e-9) - 1e-9).otherwise(F.lit(float("-inf")))
    query_blocks = max(1, -(-queries.count() // QUERIES))
    blocks = (queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("query_block"))
              .agg(F.collect_set(F.struct("vec_id", "v", "limit")).alias("queries"), F.min(reach).alias("reach")))
    pairs = (blocks.join(F.broadcast(levels), F.col("longest") >= F.col("reach"))
             .select("queries", "level", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
             .join(candidates, ["level", "block"]).select("queries", "candidates"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in range(batch.num_rows):
                q, c = (batch.column(n).slice(one, 1).flatten() for n in ("queries", "candidates"))
                rows = list(_search_block(_matrix(q.field("v"), width), q.field("vec_id").to_numpy(), q.field("limit").to_numpy(),
                                          _matrix(c.field("v"), width), c.field("vec_id").to_numpy(), rotation, k))
                columns = list(zip(*rows, strict=True)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, "query_id long, vec_id long, score long").distinct()
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
