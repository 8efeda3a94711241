"""Row positions (1, 2, 3, ...) in a total order, without a single-task window.

``row_number()`` over an unpartitioned window sends every row to one task.
Here the rows are range-partitioned on the order, sorted inside each
partition, and numbered by partition offsets: each partition counts its rows
per group, a small table of those counts gives every partition its starting
offset, and a row's position is its offset plus its place in the partition.
A hot group is simply spread over many range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "__pid"
_MID = "__mid"


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def with_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                   group_by: Sequence[str] = (), start: int = 1,
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's place in ``order`` within its ``group_by`` group.

    ``order`` must be a total order inside each group (add a unique column
    as the last tie-break).  Positions start at ``start``.  The ordered rows
    are checkpointed to the session's checkpoint folder, so the counts and
    the numbered rows come from the same materialised partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group_by] + _cols(order)
    ranged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id()))
    from ledgerline.session import checkpoint_root
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = (ranged.groupBy(_PID, *group_by)
              .agg(F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__first")))
    before = Window.partitionBy(*group_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    # Null is a group like any other.
    offsets = offsets.withColumnsRenamed({c: f"__of_{c}" for c in (_PID, *group_by)})
    same = ranged[_PID] == offsets[f"__of_{_PID}"]
    for g in group_by:
        same = same & ranged[g].eqNullSafe(offsets[f"__of_{g}"])
    joined = ranged.join(offsets, same).drop(*[f"__of_{c}" for c in (_PID, *group_by)])
    pos = F.col("__offset") + (F.col(_MID) - F.col("__first")) + F.lit(start)
    return joined.withColumn(name, pos).drop(_PID, _MID, "__n", "__first", "__offset")
