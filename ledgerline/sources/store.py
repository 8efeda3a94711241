"""Versioned Parquet tables under one root folder.

Plain Parquet has no in-place update, and overwriting a folder that the
running plan still reads destroys it.  So every write of a table goes to a
new folder: ``<root>/<table>/run-<n>`` holds the whole table, ``add-<n>``
rows added to it.  Readers see the newest whole run and what was added since,
of the writes that finished (Spark's ``_SUCCESS`` marker).  A table that only
grows is so never written twice.  Earlier runs stay readable as the table's
history, and reading a written table back cuts the plan's lineage, so a long
chain of jobs never recomputes from the raw inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WHOLE, ADDED = "run", "add"


class TableStore:
    """A folder of named tables, each a sequence of immutable writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs_and_path(self, sub: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{sub}")
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return path.getFileSystem(conf), path

    def writes(self, name: str) -> list[tuple[int, str]]:
        """Numbers and kinds of the finished writes of a table, oldest first."""
        fs, path = self._fs_and_path(name)
        if not fs.exists(path):
            return []
        done = []
        for status in fs.listStatus(path):
            child = status.getPath()
            kind, _, number = child.getName().partition("-")
            if status.isDirectory() and kind in (WHOLE, ADDED):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")
                if fs.exists(marker):
                    done.append((int(number), kind))
        return sorted(done)

    def path(self, name: str, number: int, kind: str = WHOLE) -> str:
        return f"{self.root}/{name}/{kind}-{number:06d}"

    def exists(self, name: str) -> bool:
        return bool(self.writes(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The table as of its last finished write; an empty frame of ``schema`` if none.

        Only a missing table counts as empty; any other read failure is raised.
        """
        writes = self.writes(name)
        if not writes:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} has no finished write under {self.root}")
            return self.spark.createDataFrame([], schema)
        first = max((k for k, (_, kind) in enumerate(writes) if kind == WHOLE), default=0)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[self.path(name, *w) for w in writes[first:]])

    def _next(self, name: str) -> int:
        writes = self.writes(name)
        return writes[-1][0] + 1 if writes else 1

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the whole table and return the written rows."""
        target = self.path(name, self._next(name))
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        if not partition_by:
            return self.spark.read.schema(df.schema).parquet(target)
        return self.spark.read.parquet(target).select(*df.columns)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table and return all of it; what it held is not written again."""
        rows.write.mode("errorifexists").parquet(self.path(name, self._next(name), ADDED))
        return self.read(name, rows.schema)
