"""Repeat groups: sizes, purges, keep-first collapses and histograms.

Group sizes are counted with an aggregate (partial counts map-side) and
joined back, rather than with a window: a window puts a whole group into
one task, while a join on a hot key is split by adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.merge import first_per_key

_SIZE = "__group_size"


def _all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def with_group_size(df: DataFrame, cols: Sequence[str], name: str = "group_size") -> DataFrame:
    """Add the size of the row's group on ``cols``; null when a key is null."""
    present = df.where(_all_present(cols))
    sizes = present.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
    return df.join(sizes, list(cols), "left").select(*df.columns, name)


def purge_repeats(df: DataFrame, cols: Sequence[str], keep: str = "none",
                  order: Sequence[Column | str] = ()) -> DataFrame:
    """Drop repeated rows on ``cols``.

    ``keep="none"`` drops every member of a group with more than one row and
    every row with a null key column.  ``keep="first"`` keeps the first row
    of each group by ``order`` and every row with a null key column.
    """
    if keep == "none":
        sizes = (df.where(_all_present(cols)).groupBy(*cols)
                 .agg(F.count(F.lit(1)).alias(_SIZE)).where(F.col(_SIZE) == 1).drop(_SIZE))
        return df.join(sizes, list(cols), "left_semi").select(*df.columns)
    if keep == "first":
        present = df.where(_all_present(cols))
        nulls = df.where(~_all_present(cols))
        return first_per_key(present, cols, order).unionByName(nulls)
    raise ValueError(f"keep must be 'none' or 'first', not {keep!r}")


def repeat_histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number of rows sitting in repeat groups of each size on ``cols``."""
    sizes = df.where(_all_present(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("group_size"))
    return (sizes.groupBy("group_size")
            .agg((F.count(F.lit(1)) * F.col("group_size")).alias("rows"))
            .select(F.col("group_size").cast("bigint"), F.col("rows").cast("bigint")))
