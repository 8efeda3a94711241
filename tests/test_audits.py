"""Comparison jobs on small hand-worked tables."""

import datetime as dt
from decimal import Decimal as D

from ledgerline.plans import audits as A
from ledgerline.plans import journal as J
from ledgerline.plans import ledger as L
from ledgerline.plans import statements as ST


def day(text):
    return dt.date.fromisoformat(text)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def feed(spark):
    """Made-up deliveries: p1 is pending, t1 posts it and changes in the second fetch."""
    fetches = spark.createDataFrame([(1, dt.datetime(2024, 1, 2)), (2, dt.datetime(2024, 1, 5))],
                                    "fetch_id long, fetched_at timestamp")
    cat = ("FOOD", "FOOD_SHOP")
    records = spark.createDataFrame([
        (1, 1, "p1", "a", day("2024-01-01"), "SHOP", None, 10.0, True, None, cat),
        (2, 1, "t1", "a", day("2024-01-03"), "SHOP", None, 12.5, False, "p1", cat),
        (3, 2, "t1", "a", day("2024-01-03"), "SHOP", "Shop", 12.0, False, "p1", None),
        (4, 2, "t2", "a", day("2024-01-03"), "BANK", None, 1.0, False, "unknown", None),
    ], "rec_id long, fetch_id long, transaction_id string, account_id string, date date, name string, merchant_name string,"
       " amount double, pending boolean, pending_transaction_id string, personal_finance_category struct<primary:string,detailed:string>")
    return records, fetches


def test_pending_to_posted(spark):
    assert rows(A.pending_to_posted(*feed(spark))) == [
        ("t1", "a", "p1", day("2024-01-01"), day("2024-01-03"), 2, D("10.00"), D("12.50"), D("2.50"))]


def test_stale_transactions(spark):
    assert rows(A.stale_transactions(*feed(spark))) == [
        ("t1", "amount", "12.50", "12.00"), ("t1", "feed_cat", "FOOD", None),
        ("t1", "feed_cat_detail", "FOOD_SHOP", None), ("t1", "merchant_name", None, "Shop")]


def test_fetch_coverage_gaps(spark):
    windows = [("p", "2024-01-01", "2024-01-20", "ok"), ("p", "2024-01-02", "2024-01-03", "ok"),
               ("p", "2024-01-22", "2024-01-25", "ok"), ("p", "2024-01-26", "2024-01-27", "ok"),
               ("p", "2024-02-09", "2024-02-01", "ok"), ("p", "2024-01-21", "2024-01-21", "error"),
               ("q", "2024-01-01", "2024-01-01", "ok")]
    fetches = spark.createDataFrame([(p, day(a), day(b), s) for p, a, b, s in windows],
                                    "parent_name string, window_start date, window_end date, status string")
    assert rows(A.fetch_coverage_gaps(fetches)) == [("p", day("2024-01-21"), day("2024-01-21"), 1)]


def test_category_budget_variance(spark):
    spend = spark.createDataFrame([("food", day("2024-01-01"), D("10.00")), (None, day("2024-01-01"), D("1.00")), ("Food", day("2024-01-01"), D("2.00"))],
                                  "txn_cat string, month date, spend decimal(18,2)")
    budget = spark.createDataFrame([(day("2022-01-05"), 5.0, "food"), (day("2022-01-05"), 5.01, "food"), (day("2022-02-05"), 9.0, None)],
                                   "txn_date date, txn_amount double, txn_cat string")
    assert {r[0]: r[3:] for r in rows(A.category_budget_variance(spend, budget))} == {
        "food": (D("5.01"), D("4.99")), None: (None, None), "Food": (None, None)}


def test_statement_feed_overlap_uses_each_row_once(spark):
    d = day("2024-01-01")
    history = spark.createDataFrame([("k1", "old", d, "S", D("5.00")), ("k2", "new", d, "S", D("5.00")), ("k3", "new", d, "S", D("5.00")), ("k4", "none", d, "S", D("5.00"))],
                                    "txn_key string, account string, txn_date date, txn_desc string, txn_amount decimal(18,2)")
    links = spark.createDataFrame([("old", "a"), ("new", "a"), ("none", None)], "account string, account_id string")
    delivered = spark.createDataFrame([("t2", "a", d, D("5.00"), "N"), ("t1", "a", d, D("5.00"), "N"), ("t3", None, d, D("5.00"), "N")],
                                      "txn_id string, account_id string, txn_date date, txn_amount decimal(18,2), txn_name string")
    assert [r[:2] for r in rows(A.statement_feed_overlap(history, links, delivered))] == [("k1", "t1"), ("k2", "t2")]


def test_reconcile_balances(spark):
    balances = spark.createDataFrame([(a, day(f"2024-01-0{n}"), b) for a in "dc" for n, b in ((1, D("100.00")), (3, D("90.00")), (4, None), (5, D("90.00")))],
                                     "account_id string, bal_date date, bal_current decimal(18,2)")
    accounts = spark.createDataFrame([("d", "depository"), ("c", "credit")], "account_id string, account_type string")
    ledger = spark.createDataFrame([(a, day(f"2024-01-0{n}") if n else None, v) for a in "dc" for n, v in ((1, D("7.00")), (2, D("4.00")), (3, D("6.00")), (3, None), (0, D("1.00")))],
                                   "account_id string, txn_date date, txn_amount decimal(18,2)")
    got = {(r.account_id, r.from_date.day): (r.to_date.day, r.txn_total, r.expected, r.difference)
           for r in A.reconcile_balances(balances, accounts, ledger).collect()}
    assert got == {("d", 1): (3, D("10.00"), D("90.00"), D("0.00")), ("d", 3): (5, D("0.00"), D("90.00"), D("0.00")),
                   ("c", 1): (3, D("10.00"), D("110.00"), D("-20.00")), ("c", 3): (5, D("0.00"), D("90.00"), D("0.00"))}


def test_journal_balances(spark):
    ledger = spark.createDataFrame(
        [("t1", day("2024-01-02"), "Shop\nEast", D("5.00"), "Bank", None, ""), ("t2", None, "x", D("1.00"), "Bank", "Card", "food"),
         ("t0", day("2024-01-02"), None, D("0.00"), "Bank", "Card", "food")],
        "txn_id string, txn_date date, txn_name string, txn_amount decimal(18,2), account_name_parent string, account_name string, txn_cat string")
    postings = J.journal_postings(ledger)
    assert {(r.txn_id, r.posting_no): (r.account, r.amount) for r in postings.collect()} == {
        ("t1", 1): ("Bank:", D("-5.00")), ("t1", 2): ("Uncategorised", D("5.00")),
        ("t0", 1): ("Bank:Card", D("0.00")), ("t0", 2): ("food", D("0.00"))}
    assert [r.txn_id for r in J.unposted_rows(ledger).collect()] == ["t2"]
    text = [r.value for r in J.journal_text(postings).collect()]
    assert text[1] == "2024-01-02 Shop East\n    Bank:    -5.00\n    Uncategorised    5.00\n"


def test_purge_takes_text_literally(spark):
    raw = spark.createDataFrame([("1", "acct%1"), ("2", "acct-1"), ("3", None)], "txn_id string, account_id string")
    assert [r.txn_id for r in L.without_accounts_like(raw, "t%").orderBy("txn_id").collect()] == ["2", "3"]


def test_latest_edit_of_a_key_counts(spark):
    # Made-up edits: "a" is edited in two pulls and twice in the later one, "b" is cleared later.
    edits = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 9), "a", "food"), (2, dt.datetime(2024, 1, 2), "a", "toys"), (3, dt.datetime(2024, 1, 9), "a", "fees"),
         (4, dt.datetime(2024, 1, 2), "b", "toys"), (5, dt.datetime(2024, 1, 9), "b", None), (6, dt.datetime(2024, 1, 9), None, "toys")],
        "edit_id long, pulled_at timestamp, txn_key string, txn_cat string")
    assert rows(ST.latest_edits(edits)) == [("a", "fees"), ("b", "toys")]
