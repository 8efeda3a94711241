"""Continuous feed sync with Structured Streaming.

Landed transaction records and account payloads are read as file streams and
meet the log of fetches, which is read anew for every micro-batch.  A delivery
whose fetch is not logged yet waits in a log of its own, and each compaction
looks for its fetch again.  A delivery can arrive late, after a
delivery of a later fetch, so a stored row is not final: the winner of an
id is the best by delivery order (earliest fetch, then the latest record of
that fetch) over everything landed so far.  Watermark de-duplication would
therefore be wrong, and rewriting the whole table on every micro-batch
would make each batch cost as much as the table.

Instead each micro-batch writes its own winners per key, with their
delivery-order columns, to a change log folder named by batch id.  A
replayed batch overwrites exactly its own folder, so replays add nothing,
and the stream's checkpoint lets a restart resume where it stopped.
``compact`` folds the batches logged since the last compaction into a
state table (best row per key, with the ordering columns) and writes the
raw tables from it as new table runs; it can run at any time, and its cost
is the state plus the new batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import schemas as S
from ledgerline.operators.merge import first_per_key
from ledgerline.plans import feed as FD
from ledgerline.sources.store import TableStore

LOG = "_changes"
# Names of landed record and account-payload files, or of folders of such files.
RECORDS_GLOB = "txn_records*.parquet"
SNAPSHOTS_GLOB = "account_snapshots*.parquet"


def _with_order(schema: S.StructType, last: str) -> S.StructType:
    """A table's schema with the columns that order deliveries."""
    return S.StructType(schema.fields + [S.StructField("fetched_at", S.TimestampType()), S.StructField("fetch_id", S.LongType()),
                                         S.StructField(last, S.LongType())])


@dataclass(frozen=True)
class FedTable:
    """A raw table: what it is made of, its best row per key from some deliveries, and which delivery of a key wins."""

    source: str
    rows: Callable[[DataFrame, DataFrame], DataFrame]
    keys: list[str]
    order: Callable[[], list]
    columns: list[str]
    schema: S.StructType


TABLES = {
    "raw_transactions": FedTable("records", partial(FD.feed_transactions, keep_order=True), ["txn_id"], FD.record_order, FD.RAW_COLUMNS,
                                 _with_order(S.RAW_TRANSACTIONS, "rec_id")),
    "accounts": FedTable("snapshots", partial(FD.feed_accounts, keep_order=True), ["account_id"],
                         FD.snapshot_order, FD.ACCOUNT_COLUMNS, _with_order(S.ACCOUNTS, "snap_id")),
    "raw_balances": FedTable("snapshots", partial(FD.feed_balances, keep_order=True), ["account_id", "bal_date"],
                             FD.snapshot_order, FD.BALANCE_COLUMNS, _with_order(S.RAW_BALANCES, "snap_id")),
}
SOURCES = {"records": S.TXN_RECORD, "snapshots": S.ACCOUNT_SNAPSHOT}


class FeedStreamSync:
    """Folds landed feed files into the raw transaction, account and balance tables.

    ``read_fetches`` returns the log of fetches as it is now.
    """

    def __init__(self, spark: SparkSession, store: TableStore, read_fetches: Callable[[], DataFrame], checkpoint: str):
        self.spark = spark
        self.store = store
        self.read_fetches = read_fetches
        self.checkpoint = checkpoint.rstrip("/")

    def _log_path(self, table: str, batch_id: int | None = None) -> str:
        base = f"{self.store.root}/{LOG}/{table}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    # -- per-batch work ---------------------------------------------------------
    def _fold(self, source: str) -> Callable[[DataFrame, int], None]:
        def fold(batch: DataFrame, batch_id: int) -> None:
            fetches = self.read_fetches()
            for name, table in TABLES.items():
                if table.source == source:
                    table.rows(batch, fetches).write.mode("overwrite").parquet(self._log_path(name, batch_id))
            # Few fetches are not logged yet, so looking for these first saves a shuffle of all deliveries.
            unknown = batch.select("fetch_id").distinct().join(fetches.select("fetch_id"), "fetch_id", "left_anti")
            waiting = batch.join(F.broadcast(unknown), "fetch_id", "left_semi").select(*batch.columns)
            waiting.write.mode("overwrite").parquet(self._log_path(f"waiting_{source}", batch_id))
        return fold

    # -- streams ----------------------------------------------------------------
    def start(self, landing: str, records_glob: str = RECORDS_GLOB,
              snapshots_glob: str = SNAPSHOTS_GLOB, available_now: bool = True,
              max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
        """Start both streams over the landing folder; with ``available_now`` they stop once caught up.

        Record files and account-payload files share the landing folder and
        are told apart by name patterns.  A name may be a file or a folder of
        part files; new ones are picked up as they land.
        """
        # Spark takes a path without wildcards for a folder; braces make a pattern of any name.
        opts = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": str(max_files_per_trigger)}
        records = (self.spark.readStream.schema(S.TXN_RECORD).options(**opts)
                   .parquet(f"{landing.rstrip('/')}/{{{records_glob}}}"))
        snaps = (self.spark.readStream.schema(S.ACCOUNT_SNAPSHOT).options(**opts)
                 .parquet(f"{landing.rstrip('/')}/{{{snapshots_glob}}}"))
        out = []
        for name, stream in (("records", records), ("snapshots", snaps)):
            writer = (stream.writeStream.foreachBatch(self._fold(name))
                      .option("checkpointLocation", f"{self.checkpoint}/{name}"))
            writer = writer.trigger(availableNow=True) if available_now else \
                writer.trigger(processingTime="1 minute")
            out.append(writer.start())
        return out

    def record_rejects(self) -> DataFrame:
        """Write failed fetches (they deliver nothing) to the reject table."""
        failed = self.read_fetches().where(F.col("status") == "error").select(
            "fetch_id", "parent_name", "fetched_at", "error_code")
        return self.store.write("fetch_rejects", failed)

    def _log(self, table: str, schema: S.StructType, after: int = -1) -> DataFrame:
        """Change-log rows of batches after ``after`` (partition pruning on ``batch_id``)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._log_path(table))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        with_batch = S.StructType(schema.fields + [S.StructField("batch_id", S.LongType())])
        if not fs.exists(path):
            return self.spark.createDataFrame([], with_batch)
        log = (self.spark.read.schema(with_batch).option("basePath", self._log_path(table))
               .parquet(self._log_path(table)))
        return log.where(F.col("batch_id") > F.lit(after))

    def compact(self) -> dict[str, DataFrame]:
        """Fold change-log batches newer than the last compaction into the raw tables.

        Each table keeps a state table with the delivery-order columns; the
        new batches are merged into it by the same best-per-key rule and the
        public table is written from it, so a compaction costs the state plus
        the new batches, not the whole history of the log.  Deliveries that
        came before the log row of their fetch are merged once it is there;
        merging them again changes nothing.
        """
        out = {}
        fetches = self.read_fetches()
        marker_schema = S.StructType([S.StructField("through_batch", S.LongType())])
        for name, table in TABLES.items():
            through = self.store.read(f"{name}_compacted", marker_schema).agg(F.max("through_batch")).first()[0]
            fresh = self._log(name, table.schema, -1 if through is None else through)
            oldest, newest = fresh.agg(F.min("batch_id"), F.max("batch_id")).first()
            late = table.rows(self._log(f"waiting_{table.source}", SOURCES[table.source]).drop("batch_id"), fetches)
            none_late = late.isEmpty()
            if newest is None and none_late:
                out[name] = self.store.read(name, S.StructType([table.schema[c] for c in table.columns]))
                continue
            merged = fresh.drop("batch_id")
            # One batch alone has one row per key already.
            if self.store.exists(f"{name}_state") or oldest != newest or not none_late:
                state = self.store.read(f"{name}_state", table.schema)
                merged = first_per_key(state.unionByName(merged).unionByName(late), table.keys, table.order())
            state = self.store.write(f"{name}_state", merged)
            out[name] = self.store.write(name, state.select(*table.columns))
            if newest is not None:
                self.store.write(f"{name}_compacted", self.spark.createDataFrame([(int(newest),)], marker_schema))
        return out

    def run_until_caught_up(self, landing: str, max_files_per_trigger: int | None = None,
                            **globs) -> dict[str, DataFrame]:
        """Process everything landed so far, record rejects and compact."""
        for q in self.start(landing, available_now=True, max_files_per_trigger=max_files_per_trigger,
                            **globs):
            q.awaitTermination()
        self.record_rejects()
        return self.compact()
