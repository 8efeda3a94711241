"""Worked examples for inputs that are easily misread.  All rows are made up for the tests."""

import datetime as dt
import os

from ledgerline.operators.ordering import with_positions
from ledgerline.plans import feed as FD
from ledgerline.plans import reports as RP
from ledgerline.plans import statements as ST
from ledgerline.plans.refresh import RefreshInputs, SyncRun
from ledgerline.schemas import LEDGER
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Inputs
from ledgerline.streaming.feed_sync import FeedStreamSync

from tests.util import assert_same_rows


def test_statement_lines_with_doubled_quotes_and_backslashes(spark):
    lines = [(1, "a", "f.csv", 0, "Date,Description,Extended Details,Amount"),
             (2, "a", "f.csv", 1, '01/02/2024,"JOE""S BAR, INC",x,12.50'),
             (3, "a", "f.csv", 2, '01/03/2024,"BACK\\",y,3.00')]
    lines = spark.createDataFrame(lines, "line_id long, account string, file_name string, line_no int, line string")
    accounts = spark.createDataFrame([("a", "extended_nocat")], "account string, layout string")
    got = [(r.txn_desc, float(r.txn_amount)) for r in ST.normalize_statements(lines, accounts).orderBy("line_no").collect()]
    assert got == [('JOE"S BAR, INC', 12.5), ("BACK\\", 3.0)]


def test_positions_keep_rows_without_a_group(spark):
    rows = spark.createDataFrame([("a", 2), ("a", 1), (None, 5), (None, 4)], "g string, x int")
    got = sorted(((r.g or "", r.x, r.position) for r in with_positions(rows, ["x"], group_by=["g"]).collect()))
    assert got == [("", 4, 1), ("", 5, 2), ("a", 1, 1), ("a", 2, 2)]


def test_a_window_covers_thirty_days_unless_told_otherwise(spark):
    end = dt.date(2024, 3, 31)
    raw = spark.createDataFrame([(n, end - dt.timedelta(days=n), "") for n in (-1, 0, 30, 31)], "txn_id int, txn_date date, raw_data string")
    assert sorted(r.txn_id for r in RP.transactions_in_window(raw, end=end).collect()) == [0, 30]


def test_stream_reads_tables_that_are_folders(spark, data_root, scratch):
    x = Inputs(spark, os.path.join(data_root, "sf0.001"))
    x.txn_records.repartition(3).write.parquet(f"{scratch}/in/txn_records.parquet")
    x.account_snapshots.repartition(2).write.parquet(f"{scratch}/in/account_snapshots.parquet")
    sync = FeedStreamSync(spark, TableStore(spark, f"{scratch}/tables"), lambda: x.fetch_log, f"{scratch}/progress")
    got = sync.run_until_caught_up(f"{scratch}/in", records_glob="txn_records.parquet", snapshots_glob="account_snapshots.parquet")
    assert_same_rows(got["raw_transactions"].collect(), FD.feed_transactions(x.txn_records, x.fetch_log).collect(), "raw transactions")


def test_stream_keeps_deliveries_whose_fetch_is_logged_later(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    x = Inputs(spark, data_dir)
    logged = x.fetch_log.where("fetch_id % 2 = 0")
    sync = FeedStreamSync(spark, TableStore(spark, f"{scratch}/tables"), lambda: logged, f"{scratch}/progress")
    globs = {"records_glob": "txn_records.parquet", "snapshots_glob": "account_snapshots.parquet"}
    first = sync.run_until_caught_up(data_dir, **globs)
    assert_same_rows(first["raw_transactions"].collect(), FD.feed_transactions(x.txn_records, logged).collect(), "half of the log")
    logged = x.fetch_log
    tables = sync.run_until_caught_up(data_dir, **globs)
    assert_same_rows(tables["raw_transactions"].collect(), FD.feed_transactions(x.txn_records, x.fetch_log).collect(), "raw transactions")
    assert_same_rows(tables["accounts"].collect(), FD.feed_accounts(x.account_snapshots, x.fetch_log).collect(), "accounts")
    assert_same_rows(tables["raw_balances"].collect(), FD.feed_balances(x.account_snapshots, x.fetch_log).collect(), "balances")


def test_an_old_review_is_applied_once(spark, data_root, scratch):
    x = Inputs(spark, os.path.join(data_root, "sf0.001"))
    first = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def cells(*pulls):
        rows = []
        for k, (when, category) in enumerate(pulls):
            rows += [(10 * k, when, "t", 1, ["Date", "Amount", "Description", "Account", "Category", "Complete", "Key"]),
                     (10 * k + 1, when, "t", 2, ["45292", "1.00", "shop", "p", category, "False", "t1"])]
        return spark.createDataFrame(rows, "grid_row_id long, pulled_at timestamp, tab string, row_no int, cells array<string>")

    store = TableStore(spark, scratch)

    def applied(pulls):
        run = SyncRun(store, RefreshInputs(x.txn_records, x.fetch_log, x.account_snapshots, x.manual_entries, cells(*pulls), x.budget_history, x.account_ref))
        return [(r.txn_id, r.txn_cat) for r in run.reviews_to_apply(run.import_reviews()).collect()]

    assert applied([(first, "")]) == [("t1", "")]
    row = {f.name: "t1" if f.name == "txn_id" else None for f in LEDGER.fields}
    store.write("ledger", spark.createDataFrame([row], LEDGER))
    store.write("reviews_through", spark.createDataFrame([(first,)], "pulled_at timestamp"))
    assert applied([(first, "")]) == []
    assert applied([(first, ""), (first + dt.timedelta(days=7), "")]) == [("t1", "")]
