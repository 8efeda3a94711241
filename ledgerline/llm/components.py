"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (a, b).

    Each round merges nodes into their smallest neighbour's smallest
    neighbour and keeps only links between different merged nodes.  The
    graph shrinks to at most about half in a round, whatever its shape, and
    a node with very many links is only ever aggregated.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct().checkpoint()
    merged = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("parent"))
        upper = parent.select(F.col("node").alias("parent"), F.col("parent").alias("component"))
        parent = parent.join(upper, "parent").select("node", "component").checkpoint()
        if merged is None:
            merged = parent
        else:
            step = parent.select(F.col("node").alias("component"), F.col("component").alias("next"))
            merged = merged.join(step, "component", "left").select("node", F.coalesce("next", "component").alias("component")).checkpoint()
        ends = [parent.select(F.col("node").alias(x), F.col("component").alias(f"{x}_to")) for x in "ab"]
        links = (links.join(ends[0], "a").join(ends[1], "b").select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
                 .where("a < b").distinct().checkpoint())
        if links.isEmpty():
            return merged
