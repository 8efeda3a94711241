"""Whole runs: reruns change nothing, the stream equals the batch, exports read back."""

import os

import pandas as pd
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.merge import first_per_key
from ledgerline.plans import balances as B
from ledgerline.plans import feed as FD
from ledgerline.plans import ledger as L
from ledgerline.plans import reviews as R
from ledgerline.plans.refresh import StatementRun, SyncRun, refresh_inputs
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Inputs
from ledgerline.streaming import feed_sync
from ledgerline.streaming.feed_sync import FeedStreamSync
from tests.util import assert_same_rows


def test_refresh_rerun_changes_nothing(spark, data_root, scratch):
    x = Inputs(spark, os.path.join(data_root, "sf0.001"))
    store = TableStore(spark, scratch)
    first = SyncRun(store, refresh_inputs(x)).run().collect()
    tables = {t: store.read(t).collect() for t in ["raw_transactions", "accounts", "raw_balances", "reviews",
                                                    "labels", "balance_history"]}
    second = SyncRun(store, refresh_inputs(x)).run().collect()
    assert_same_rows(second, first, "ledger")
    for t, rows in tables.items():
        assert_same_rows(store.read(t).collect(), rows, t)
    # the written ledger equals the composed final ledger
    assert_same_rows(first, jobs.final_ledger(x).collect(), "final ledger")


def test_exports_predict_once(spark, data_root):
    """Writing the export and reading the result do not search the nearest labels again."""
    ledger = jobs.final_ledger(Inputs(spark, os.path.join(data_root, "sf0.001")))
    assert "FlatMapCoGroups" not in ledger._jdf.queryExecution().toString()


def test_confirmed_rows_are_never_predicted(spark, data_root):
    x = Inputs(spark, os.path.join(data_root, "sf0.001"))
    reviewed = jobs.reviewed_ledger(x)
    final = jobs.final_ledger(x)
    confirmed = reviewed.where("txn_cat_flag").select("txn_id", "txn_cat")
    after = final.join(confirmed.withColumnRenamed("txn_cat", "before"), "txn_id")
    assert after.where(~F.col("txn_cat").eqNullSafe(F.col("before"))).count() == 0


def test_balance_history_law(spark, data_root):
    x = Inputs(spark, os.path.join(data_root, "sf0.01"))
    hist = jobs._history(spark, x.data_dir, "anchored")
    totals = B.daily_totals(jobs.reviewed_ledger(x))
    nxt = hist.select("account_name_parent", F.date_sub("bal_date", 1).alias("bal_date"),
                      F.col("bal_processed").alias("next_bal"))
    joined = (hist.join(nxt, ["account_name_parent", "bal_date"])
              .join(totals.withColumnRenamed("txn_date", "bal_date"), ["account_name_parent", "bal_date"], "left")
              .withColumn("t", F.coalesce("total", F.lit(0))))
    assert joined.count() > 0
    assert joined.where(F.col("bal_processed") - F.col("next_bal") != F.col("t")).count() == 0


def test_review_grid_round_trip(spark, data_root):
    x = Inputs(spark, os.path.join(data_root, "sf0.001"))
    ledger = jobs.final_ledger(x).checkpoint()
    grid = R.export_review_grid(R.export_reviews(ledger, x.account_ref))
    cells = grid.select(F.monotonically_increasing_id().alias("grid_row_id"),
                        F.lit("2030-01-01 00:00:00").cast("timestamp").alias("pulled_at"),
                        "tab", "row_no", "cells")
    again = L.apply_reviews(ledger, R.latest_reviews(cells))
    assert_same_rows(again.collect(), ledger.collect(), "round trip")


def test_export_positions_are_dense_and_ordered(spark, data_root):
    x = Inputs(spark, os.path.join(data_root, "sf0.01"))
    out = R.export_reviews(jobs.reviewed_ledger(x), x.account_ref).toPandas()
    for _, g in out.groupby("tab"):
        g = g.sort_values("position")
        assert list(g["position"]) == list(range(1, len(g) + 1))
        expected = g.sort_values(["Date", "Key"], ascending=[False, True], na_position="last")["Key"].tolist()
        assert g["Key"].tolist() == expected


def test_stream_equals_batch_after_restart(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    x = Inputs(spark, data_dir)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    records = pd.read_parquet(os.path.join(data_dir, "txn_records.parquet"))
    snaps = pd.read_parquet(os.path.join(data_dir, "account_snapshots.parquet"))
    # later fetches land first, so earlier deliveries arrive after later ones
    rec_parts = [records[records.fetch_id % 3 == i] for i in (2, 1, 0)]
    snap_parts = [snaps[snaps.fetch_id % 3 == i] for i in (2, 1, 0)]

    def land(i):
        rec_parts[i].to_parquet(os.path.join(landing, f"txn_records_{i}.parquet"))
        snap_parts[i].to_parquet(os.path.join(landing, f"account_snapshots_{i}.parquet"))

    store = TableStore(spark, os.path.join(scratch, "tables"))
    progress = os.path.join(scratch, "progress")
    land(0)
    FeedStreamSync(spark, store, lambda: x.fetch_log, progress).run_until_caught_up(landing)
    land(1)
    land(2)
    # a restart resumes from the saved progress and takes the new files in two batches
    sync = FeedStreamSync(spark, store, lambda: x.fetch_log, progress)
    tables = sync.run_until_caught_up(landing, max_files_per_trigger=1)
    assert_same_rows(tables["raw_transactions"].collect(),
                     FD.feed_transactions(x.txn_records, x.fetch_log).collect(), "raw transactions")
    assert_same_rows(tables["accounts"].collect(),
                     FD.feed_accounts(x.account_snapshots, x.fetch_log).collect(), "accounts")
    assert_same_rows(tables["raw_balances"].collect(),
                     FD.feed_balances(x.account_snapshots, x.fetch_log).collect(), "balances")
    # replaying after the end adds nothing
    again = FeedStreamSync(spark, store, lambda: x.fetch_log, progress).run_until_caught_up(landing)
    assert again["raw_transactions"].count() == tables["raw_transactions"].count()
    rejects = store.read("fetch_rejects").count()
    assert rejects == x.fetch_log.where("status = 'error'").count()


def test_stream_sorts_one_batch_once(spark, data_root, scratch, monkeypatch):
    """A first batch alone has one row per key, so compacting it merges nothing; what is not logged yet waits."""
    x = Inputs(spark, os.path.join(data_root, "sf0.001"))
    merged = []
    monkeypatch.setattr(feed_sync, "first_per_key", lambda *a: merged.append(a) or first_per_key(*a))
    known = x.fetch_log.where("fetch_id % 5 != 0")
    sync = FeedStreamSync(spark, TableStore(spark, f"{scratch}/tables"), lambda: known, f"{scratch}/progress")
    tables = sync.run_until_caught_up(x.data_dir, records_glob="txn_records.parquet", snapshots_glob="account_snapshots.parquet")
    assert_same_rows(tables["raw_transactions"].collect(), FD.feed_transactions(x.txn_records, known).collect())
    assert not merged
    waiting = sync._log("waiting_records", feed_sync.SOURCES["records"]).count()
    assert waiting == x.txn_records.join(known, "fetch_id", "left_anti").count() > 0


def test_statement_run_rerun_changes_nothing(spark, data_root, scratch):
    x = Inputs(spark, os.path.join(data_root, "sf0.01"))
    from ledgerline.plans.refresh import StatementInputs
    inputs = StatementInputs(x.statement_lines, x.statement_accounts, x.balance_files)
    store = TableStore(spark, scratch)
    first = StatementRun(store, inputs).run().collect()
    owners = store.read("owner_export").collect()
    second = StatementRun(store, inputs).run().collect()
    assert_same_rows(second, first, "history")
    assert len(second) == len({r.txn_key for r in second})
    assert_same_rows(store.read("owner_export").collect(), owners, "owner export")


def test_ingest_twice_changes_nothing(spark, data_root, scratch):
    x = Inputs(spark, os.path.join(data_root, "odd"))
    store = TableStore(spark, scratch)
    run = SyncRun(store, refresh_inputs(x))
    run.ingest()
    before = store.read("raw_transactions").collect()
    first = store.writes("raw_transactions")
    run.ingest()
    assert_same_rows(store.read("raw_transactions").collect(), before, "raw")
    # the second run writes new rows only, and there are none
    for write in store.writes("raw_transactions")[len(first):]:
        assert spark.read.parquet(store.path("raw_transactions", *write)).count() == 0


def test_hand_kept_accounts_release_transactions(spark, data_root, scratch):
    """The account names are made up for the test."""
    x = Inputs(spark, os.path.join(data_root, "sf0.01"))
    run = SyncRun(TableStore(spark, scratch), refresh_inputs(x))
    run.ingest()
    before = run.extend_ledger().collect()
    held = [r for r in run.store.read("held_back").collect() if r.account_id]
    assert held
    kept = spark.createDataFrame([(r.account_id, "By hand") for r in held] + [(before[0].account_id, "By hand"), (None, "x")], "account_id string, account_name string")
    for _ in range(2):
        run.add_accounts(kept)
        after = run.extend_ledger().collect()
        assert_same_rows([r for r in after if r.account_name != "By hand"], before)
        assert sorted(r.txn_id for r in after if r.account_name == "By hand") == sorted(r.txn_id for r in held)
