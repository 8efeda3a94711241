"""Small hand-made inputs for ties, nulls and the documented rules.

Every row in this file (names, accounts, keys, statement lines) is made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.operators.groups import purge_repeats, repeat_histogram
from ledgerline.operators.merge import merge_keep_stored, upsert
from ledgerline.plans import balances as B
from ledgerline.plans import categorize as C
from ledgerline.plans import ledger as L
from ledgerline.plans import reviews as R
from ledgerline.plans import statements as ST

D = dt.date


def _labels(spark, rows):
    return spark.createDataFrame([(i, n, c) for i, (n, c) in enumerate(rows)],
                                 "label_pos bigint, label_name string, label_cat string")


def test_merges_keep_stored_and_upsert(spark):
    stored = spark.createDataFrame([("t1", 10)], "k string, v int")
    incoming = spark.createDataFrame([("t1", 99), ("t2", 5), ("t2", 6)], "k string, v int")
    first = incoming.groupBy("k").agg(F.min_by("v", F.col("v")).alias("v"))  # earlier row: 5
    assert sorted(merge_keep_stored(stored, first, ["k"]).collect()) == [("t1", 10), ("t2", 5)]
    last = spark.createDataFrame([("t1", 99), ("t2", 6)], "k string, v int")
    assert sorted(upsert(stored, last, ["k"]).collect()) == [("t1", 99), ("t2", 6)]


def test_nearest_name_vote_ties_and_k(spark):
    labels = _labels(spark, [("CAFE A", "Dining"), ("CAFE B", "Coffee"), ("CAFE C", "Snacks"),
                             ("CAFE D", "Dining"), ("FUEL STOP", "Auto")])

    def predict(name, k):
        q = spark.createDataFrame([(name,)], "qname string")
        votes = C.vote(C.nearest_labels(q, labels, k)).collect()
        return votes[0]["txn_cat"] if votes else None

    assert predict("CAFE X", 3) == "Coffee"
    assert predict("CAFE X", 10) == "Dining"
    assert predict("FUEL SHOP", 1) == "Auto"
    assert predict("FUEL SHOP", 10) == "Dining"


def test_prediction_edge_rows(spark):
    labels = _labels(spark, [("CAFE", None), ("CAFE", ""), ("BAR", "Drinks")])
    ledger = spark.createDataFrame([
        ("t1", "CAFE", "", False), ("t2", None, "", False), ("t3", "CAFE", "Dining", False),
        ("t4", "CAFE", "", True)], "txn_id string, txn_name string, txn_cat string, txn_cat_flag boolean")
    got = {r["txn_id"]: r["txn_cat"] for r in C.predict_categories(ledger, labels, k=2).collect()}
    # a null label category takes a slot but no vote; '' counts as a value
    assert got == {"t1": "", "t2": None}


def test_edit_distance_counts_code_points(spark):
    labels = _labels(spark, [("café", "A"), ("cafe", "B")])
    q = spark.createDataFrame([("cafë",)], "qname string")
    near = C.nearest_labels(q, labels, 2).orderBy("rank").collect()
    assert [(r["label_name"], r["distance"]) for r in near] == [("café", 1), ("cafe", 1)]


def _history_inputs(spark):
    ledger = spark.createDataFrame(
        [("P", D(2024, 1, 2), Decimal("10.00")), ("P", D(2024, 1, 3), Decimal("-15.00")),
         ("P", D(2024, 1, 5), Decimal("7.00"))],
        "account_name_parent string, txn_date date, txn_amount decimal(18,2)")
    snaps = spark.createDataFrame([("P", D(2024, 1, 3), Decimal("100")), ("P", D(2024, 1, 5), Decimal("93"))],
                                  "account_name_parent string, bal_date date, bal_current decimal(18,2)")
    return ledger, snaps


def test_balance_history_modes(spark):
    ledger, snaps = _history_inputs(spark)
    start, end = D(2024, 1, 1), D(2024, 1, 5)

    def values(mode, s):
        out = B.balance_history(ledger, s, start, end, mode).orderBy("bal_date").collect()
        return [float(r["bal_processed"]) for r in out]

    assert values("anchored", snaps) == [95, 95, 85, 100, 100]
    assert values("anchored", snaps.where(F.col("bal_date") == D(2024, 1, 3))) == [95, 95, 85, 100, 100]
    assert values("literal", snaps) == [102, 102, 92, 7, 7]


def test_balance_history_anchor_outside_window(spark):
    ledger, snaps = _history_inputs(spark)
    early = spark.createDataFrame([("P", D(2023, 12, 30), Decimal("50"))],
                                  "account_name_parent string, bal_date date, bal_current decimal(18,2)")
    quiet = spark.createDataFrame([("Q", D(2024, 1, 4), Decimal("8"))],
                                  "account_name_parent string, bal_date date, bal_current decimal(18,2)")
    out = B.balance_history(ledger, early.unionByName(quiet), D(2024, 1, 1), D(2024, 1, 5)).collect()
    got = {(r[0], r[1]): float(r[2]) for r in out}
    # sums run from the anchor day; the opening balance of day d is A minus what was spent before d
    assert got[("P", D(2024, 1, 1))] == 50
    assert got[("P", D(2024, 1, 3))] == 40
    assert got[("P", D(2024, 1, 5))] == 55
    # a parent with no ledger rows gets only its anchor day
    assert [k for k in got if k[0] == "Q"] == [("Q", D(2024, 1, 4))]


def test_forward_fill_stays_within_account(spark):
    readings = spark.createDataFrame(
        [("a", D(2024, 1, 1), Decimal("10")), ("a", D(2024, 1, 3), Decimal("30")),
         ("b", D(2024, 1, 2), Decimal("5"))], "account string, bal_date date, balance decimal(18,2)")
    accounts = spark.createDataFrame([("a",), ("b",)], "account string")
    out = ST.daily_balances(readings, accounts, D(2024, 1, 1)).orderBy("account", "bal_date").collect()
    assert [(r[0], None if r[2] is None else float(r[2])) for r in out] == [
        ("a", 10), ("a", 10), ("a", 30), ("b", None), ("b", 5), ("b", 5)]


def _cells(spark, rows):
    ts = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
    data = [(i, ts, "tab1", i + 1, cells) for i, cells in enumerate(rows)]
    return spark.createDataFrame(data, S.REVIEW_CELLS)


def test_review_import_and_overlay(spark):
    header = ["Date", "Amount", "Description", "Account", "Category", "Complete", "Key"]
    ledger = spark.createDataFrame([("t1", "acc", "x", D(2024, 1, 5), Decimal("10.00"), "P", "n", "Dining", False)],
                                   S.LEDGER)

    def after(row):
        cells = _cells(spark, [header, row])
        out = L.apply_reviews(ledger, R.latest_reviews(cells)).collect()[0]
        return out["txn_date"], out["txn_amount"], out["txn_cat"], out["txn_cat_flag"]

    assert after(["45292", "12.5", "x", "P", "Travel", "True", "t1"]) == (D(2024, 1, 1), Decimal("12.50"), "Travel", True)
    assert after(["45296", "abc", "x", "P", "", "yes", "t1"]) == (D(2024, 1, 5), Decimal("10.00"), "", False)
    assert after(["45292", "12.5", "x", "P", "Travel", "True"]) == (D(2024, 1, 5), Decimal("10.00"), "Dining", False)
    assert after(["45292", "12.5", "x", "P", "Travel", "True", "t9"]) == (D(2024, 1, 5), Decimal("10.00"), "Dining", False)


def test_review_header_position_and_latest_pull(spark):
    t0 = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2024, 1, 11, tzinfo=dt.timezone.utc)
    rows = [
        (1, t0, "tab", 1, ["Transactions to review", ""]),
        (2, t0, "tab", 2, ["Key", "Amount", "Description", "Account", "Category", "Complete", "Date"]),
        (3, t0, "tab", 3, ["k1", "1.00", "d", "P", "Old", "True", "45292.9"]),
        (4, t1, "tab", 1, ["Date", "Amount", "Description", "Account", "Category", "Complete", "Key"]),
        (5, t1, "tab", 2, ["45293", "$1,204.10", "d", "P", "New", "False", "k1"]),
        (6, t1, "tab", 3, ["45294", "2.00", "d", "P", "Newer", "False", "k1"]),
    ]
    cells = spark.createDataFrame(rows, S.REVIEW_CELLS)
    out = R.latest_reviews(cells).collect()
    assert [(r["txn_id"], r["txn_date"], r["txn_amount"], r["txn_cat"]) for r in out] == [
        ("k1", D(2024, 1, 3), Decimal("2.00"), "Newer")]
    pref = R.dedup_prefer_confirmed(cells).collect()
    assert [(r["txn_cat"], r["txn_date"]) for r in pref] == [("Old", D(2024, 1, 1))]


def test_repeat_purge_and_histogram(spark):
    df = spark.createDataFrame(
        [("t1", "a", "GYM", 30.0), ("t2", "a", "GYM", 30.0), ("t3", "a", "CAFE", 4.0), ("t4", "a", None, 9.0)],
        "id string, account_id string, name string, amount double")
    keys = ["account_id", "name", "amount"]
    assert [r.id for r in purge_repeats(df, keys, "none").collect()] == ["t3"]
    kept = purge_repeats(df, keys, "first", order=[F.col("id")]).collect()
    assert sorted(r.id for r in kept) == ["t1", "t3", "t4"]
    assert sorted(tuple(r) for r in repeat_histogram(df, keys).collect()) == [(1, 1), (2, 2)]


def test_statement_keys_and_merge(spark):
    accounts = spark.createDataFrame([("card", "Card", "me", "CC", "post_date")], S.STATEMENT_ACCOUNTS)
    lines = spark.createDataFrame([
        (1, "card", "f1.csv", 0, "Transaction Date,Post Date,Description,Category,Amount"),
        (2, "card", "f1.csv", 1, "01/02/2024,01/03/2024,CAFE,Food,-4.5"),
        (3, "card", "f1.csv", 2, "01/02/2024,01/03/2024,CAFE,Food,-4.5\r"),
        (4, "card", "f1.csv", 3, "Total,,,,"),
        (5, "card", "f2.csv", 0, "Transaction Date,Post Date,Description,Category,Amount"),
        (6, "card", "f2.csv", 1, "01/02/2024,01/03/2024,CAFE,Food,-4.5"),
        (7, "card", "f2.csv", 2, "01/02/2024,01/03/2024,CAFE,Food,-4.5"),
        (8, "card", "f2.csv", 3, '01/04/2024,01/05/2024,"BAR, GRILL",Food,-10.00  '),
        (9, "card", "f2.csv", 4, "   "),
    ], S.STATEMENT_LINES)
    norm = ST.normalize_statements(lines, accounts)
    keys = sorted(r.txn_key for r in norm.collect())
    assert keys == ["2024-01-024.50CAFEcard_1", "2024-01-024.50CAFEcard_1", "2024-01-024.50CAFEcard_2",
                    "2024-01-024.50CAFEcard_2", "2024-01-0410.00BAR, GRILLcard_1"]
    empty = spark.createDataFrame([], S.STATEMENT_HISTORY)
    merged = ST.merge_statements(empty, norm)
    assert merged.count() == 3
    assert ST.merge_statements(merged, norm).count() == 3
    rejects = sorted((r.line_id, r.reason) for r in ST.statement_line_rejects(lines, accounts).collect())
    assert rejects == [(4, "no_date"), (9, "blank")]


def test_group_totals_overlap(spark):
    report = spark.createDataFrame(
        [("c", D(2024, 1, 1), Decimal("100"), "Checking"), ("s", D(2024, 1, 1), Decimal("50"), "Savings"),
         ("cc", D(2024, 1, 1), Decimal("-30"), "CC"), ("h", D(2024, 1, 1), Decimal("7"), "HSA"),
         ("r", D(2024, 1, 1), Decimal("200"), "Retirement")],
        "account string, bal_date date, balance decimal(18,2), balance_type string")
    got = {r["group"]: float(r["total"]) for r in ST.balance_group_totals(report).collect()}
    assert got == {"Savings+Checking+CC": 120, "HSA": 7, "Retirement": 200, "Checking+CC": 70}


def test_mark_reviewed_only_matched_changed_rows(spark):
    hist = spark.createDataFrame([
        ("k1", "a", D(2024, 1, 1), "x", Decimal("1"), "No Category", "New", True, None, None, None),
        ("k2", "a", D(2024, 1, 1), "y", Decimal("1"), "Food", "New", True, None, None, None),
        ("k3", "a", D(2024, 1, 1), "z", Decimal("1"), "Food", "New", True, None, None, None)],
        S.STATEMENT_HISTORY)
    edits = spark.createDataFrame([("k1", "Travel"), ("k2", "Food")], "txn_key string, txn_cat string")
    got = {r.txn_key: (r.txn_cat, r.txn_cond_fmt) for r in ST.mark_reviewed(hist, edits).collect()}
    assert got == {"k1": ("Travel", "Complete"), "k2": ("Food", "New"), "k3": ("Food", "New")}
