"""Runs over stored tables: balance history by month, a year started over, stores, reviewed statements, and spending reports."""

import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import balances as B
from ledgerline.plans import reports as RP
from ledgerline.plans import statements as ST
from ledgerline.plans.refresh import SyncRun, balance_replay, month_view, refresh_inputs
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Inputs

START = datetime.date(2023, 1, 1)


def test_each_month_adds_what_a_fresh_computation_gives(spark, data_root, scratch):
    x = refresh_inputs(Inputs(spark, f"{data_root}/sf0.001"))
    months = [datetime.date(2023, 1, 31), datetime.date(2023, 2, 28)]
    history = balance_replay(TableStore(spark, f"{scratch}/replay"), x, months[0], months[1], start=START).collect()
    assert {r.run_date for r in history} == set(months) and all(r.bal_date <= r.run_date for r in history)
    assert len({(r.account_name_parent, r.bal_date) for r in history}) == len(history)
    for month in months:
        run = SyncRun(TableStore(spark, f"{scratch}/{month}"), month_view(x, month), start=START, as_of=month)
        ledger = run.reviewed()
        fresh = B.balance_history(ledger, B.parent_balances(run._read("raw_balances"), run._read("accounts")), START, month)
        values = {(r.account_name_parent, r.bal_date): r.bal_processed for r in fresh.collect()}
        stored = {(r.account_name_parent, r.bal_date): r.bal_processed for r in history if r.run_date == month}
        assert stored and {k: values.get(k) for k in stored} == stored


def test_a_month_takes_only_its_own_reviews(spark, data_root, scratch):
    """Earlier pulls are stored already, and a month without a pull does not forget them."""
    x = refresh_inputs(Inputs(spark, f"{data_root}/sf0.001"))
    first, second = datetime.date(2023, 6, 30), datetime.date(2023, 7, 31)
    store = TableStore(spark, scratch)
    views = [month_view(x, first), month_view(x, second, first)]
    assert views[1].cells.where("pulled_at < '2023-07-01'").count() == 0
    stored = [SyncRun(store, view).import_reviews().collect() for view in views][-1]
    whole = SyncRun(TableStore(spark, f"{scratch}/whole"), month_view(x, second)).import_reviews().collect()
    assert stored and sorted(map(str, stored)) == sorted(map(str, whole))
    run = SyncRun(store, views[0])
    for cells in (x.cells, x.cells.limit(0)):
        run.x.cells = cells
        run.store_ledger(run._read("ledger"))
    assert store.read("reviews_through").first()[0] == x.cells.agg(F.max("pulled_at")).first()[0]


def test_a_year_started_over(spark, data_root, scratch):
    x = refresh_inputs(Inputs(spark, f"{data_root}/sf0.001"))
    run = SyncRun(TableStore(spark, f"{scratch}/reset"), x)
    before = {r.txn_id: r for r in run.run().collect()}
    built = {r.txn_id: r for r in jobs.built_ledger(Inputs(spark, f"{data_root}/sf0.001")).collect()}
    after = {r.txn_id: r for r in run.reset_year(2024).collect()}
    gone = {k for k, r in before.items() if r.txn_date and r.txn_date.year == 2024}
    assert gone and after.keys() == before.keys()
    assert all(after[k] == before[k] for k in before.keys() - gone)
    plain = lambda r: [v for c, v in r.asDict().items() if c != "txn_cat"]
    assert all(plain(after[k]) == plain(built[k]) for k in gone)
    for name in ("labels", "reviews"):
        assert not {r.txn_id for r in run._read(name).select("txn_id").collect()} & gone
    days = Counter((r.account_name_parent, r.bal_date) for r in run._read("balance_history").collect())
    assert days and max(days.values()) == 1


def test_stores(spark):
    # Invented purchases.
    ledger = spark.createDataFrame([(k, n, None, None) for k, n in [("1", "shop 1"), ("2", "shop 1"), ("3", "shop 1"), ("4", "shop 1"), ("5", "other"), ("6", None), ("7", None), ("8", "SHOP 1")]],
                                   "txn_id string, txn_name string, txn_date date, txn_amount decimal(18,2)")
    delivered = spark.createDataFrame([("1", "B"), ("2", "A"), ("6", "C")], "txn_id string, merchant_name string")
    manual = spark.createDataFrame([("3", "  "), ("4", " A"), ("9", "Z")], "txn_id string, merchant_name string")
    got = {r.txn_id: r.store for r in RP.name_stores(ledger, delivered, manual).collect()}
    assert got == {"1": "B", "2": "A", "3": " A", "4": " A", "5": "other", "6": "C", "7": None, "8": "SHOP 1"}


def test_reviewed_statements(spark, data_root):
    x = Inputs(spark, f"{data_root}/sf0.001")
    edits = {}
    for e in sorted(x.review_edits.where("txn_cat is not null and txn_key is not null").collect(), key=lambda e: (e.pulled_at, e.edit_id)):
        edits[e.txn_key] = e.txn_cat
    rows = jobs.statement_review_run(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == jobs.merge_statements(spark, f"{data_root}/sf0.001").count()
    reviewed = {r.txn_key for r in rows if edits.get(r.txn_key, "No Category") != "No Category"}
    assert reviewed and {r.txn_key for r in rows if r.txn_cond_fmt == "Complete"} == reviewed
    assert all(r.txn_cat == edits[r.txn_key] for r in rows if r.txn_key in reviewed)
    assert {r.txn_cat for r in rows if r.txn_key not in reviewed} <= {edits[k] for k in reviewed}


@pytest.mark.parametrize("extra", [0, 30])
def test_statement_files_with_many_columns(spark, extra):
    # Invented statement lines; the amount stands last.
    header = ",".join(["Date", "Description", *(f"X{k}" for k in range(extra)), "Amount"])
    line = ",".join(["01/02/2024", '"Store ""A"", north"', *("" for _ in range(extra)), "12.50"])
    lines = spark.createDataFrame([(0, "a", "f", 0, header), (1, "a", "f", 1, line), (2, "a", "g", 0, "Date,Description"), (3, "a", "g", 1, "01/02/2024,x")],
                                  "line_id long, account string, file_name string, line_no int, line string")
    accounts = spark.createDataFrame([("a", "extended_nocat")], "account string, layout string")
    got, = ST.normalize_statements(lines, accounts).collect()
    assert (got.txn_desc, str(got.txn_amount)) == ('Store "A", north', "12.50")
    assert [(r.line_id, r.reason) for r in ST.statement_line_rejects(lines, accounts).collect()] == [(3, "no_amount")]


def test_spending_reports(spark):
    # Invented ledger rows.
    day = datetime.date
    rows = [("a1", "shop", day(2024, 1, 5), 10, "Food"), ("a1", "shop", day(2024, 1, 9), -4, "Food"), ("a1", None, None, 7, ""), ("a2", "Shop", day(2024, 2, 1), None, None), ("a2", "shop", None, 3, "food")]
    ledger = spark.createDataFrame(rows, "account_id string, txn_name string, txn_date date, txn_amount int, txn_cat string").withColumns(
        {"txn_amount": F.col("txn_amount").cast("decimal(18,2)"), "account_name_parent": F.lit("p"), "account_name": F.lit("n")})
    spend = {(r.txn_cat, r.month): (r.txn_count, int(r.spend)) for r in RP.category_spend(ledger).collect()}
    assert spend == {("Food", day(2024, 1, 1)): (2, 6), (None, day(2024, 2, 1)): (1, 0)}
    assert {r.txn_name: (r.last_date, r.purchases) for r in RP.last_purchase(ledger).collect()} == {"shop": (day(2024, 1, 9), 3), "Shop": (day(2024, 2, 1), 1)}
    summary = {r.account_id: (r.txn_count, int(r.money_out), int(r.money_in), r.first_date, r.last_date) for r in RP.account_activity_summary(ledger).collect()}
    assert summary == {"a1": (3, 17, 4, day(2024, 1, 5), day(2024, 1, 9)), "a2": (2, 3, 0, day(2024, 2, 1), day(2024, 2, 1))}
