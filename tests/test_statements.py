"""Statement parsing against a plain-Python reading of the same lines."""

import csv
import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans import statements as ST
from ledgerline.plans.refresh import StatementInputs, StatementRun
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Inputs, read_folder_lines
from tests.util import assert_same_rows

# Where each layout's fields stand in its lines, counted from 0.
PLACES = {
    "debit_credit": {"date": 0, "desc": 1, "debit": 2, "credit": 3},
    "original_desc": {"date": 0, "desc": 2, "addl_desc": 1, "addl_cat": 3, "amount": 4, "negate": True},
    "extended": {"date": 0, "desc": 1, "addl_desc": 2, "addl_cat": 3, "amount": 4},
    "extended_nocat": {"date": 0, "desc": 1, "addl_desc": 2, "amount": 3},
    "post_date": {"date": 0, "desc": 2, "addl_post_date": 1, "addl_cat": 3, "amount": 4, "negate": True},
}


def python_normalize(lines, accounts):
    layouts = {a.account: a.layout for a in accounts}
    rows = []
    for ln in lines:
        if ln.line_no == 0 or layouts.get(ln.account) is None:
            continue
        text = ln.line.rstrip(" \r")
        fields = next(csv.reader([text])) if text else []
        if not fields:
            continue
        try:
            day = dt.datetime.strptime(fields[0], "%m/%d/%Y").date()
            if len(fields[0]) != 10:
                continue
        except ValueError:
            continue
        spec = PLACES[layouts[ln.account]]

        def f(key):
            i = spec.get(key)
            if i is None or i >= len(fields) or fields[i] == "":
                return None
            return fields[i]

        def money(key):
            v = f(key)
            try:
                return Decimal(v).quantize(Decimal("0.01")) if v is not None else Decimal("0.00")
            except Exception:
                return Decimal("0.00")
        if layouts[ln.account] == "debit_credit":
            amount = money("debit") + money("credit")
        else:
            amount = -money("amount") if spec.get("negate") else money("amount")
        rows.append([ln.account, ln.file_name, ln.line_no, day, f("desc"), amount, f("addl_desc"), f("addl_cat"),
                     f("addl_post_date")])
    rows.sort(key=lambda r: (r[0], r[1], r[2]))
    counts, out = {}, []
    for r in rows:
        k = (r[0], r[1], r[3], r[5], r[4])
        counts[k] = counts.get(k, 0) + 1
        key = f"{r[3].isoformat()}{r[5]}{r[4] or ''}{r[0]}_{counts[k]}"
        out.append((r[0], r[1], r[2], key, r[3], r[4], r[5], "No Category", "New", True, r[6], r[7], r[8]))
    return out


def test_normalize_equals_python_reading(spark, data_root):
    for folder in ("sf0.01", "sf0.1", "odd"):
        x = Inputs(spark, os.path.join(data_root, folder))
        lines = x.statement_lines.collect()
        accounts = x.statement_accounts.collect()
        got = ST.normalize_statements(x.statement_lines, x.statement_accounts).collect()
        assert_same_rows(got, python_normalize(lines, accounts), folder)


def test_merge_and_exports(spark, data_root):
    x = Inputs(spark, os.path.join(data_root, "sf0.01"))
    norm = python_normalize(x.statement_lines.collect(), x.statement_accounts.collect())
    first = {}
    for r in sorted(norm, key=lambda r: (r[1], r[2])):
        first.setdefault(r[3], r)
    from ledgerline.schemas import STATEMENT_HISTORY
    empty = spark.createDataFrame([], STATEMENT_HISTORY)
    hist = ST.merge_statements(empty, ST.normalize_statements(x.statement_lines, x.statement_accounts))
    expected = [(k, r[0], r[4], r[5], r[6], r[7], r[8], r[9], r[10], r[11], r[12]) for k, r in first.items()]
    assert_same_rows(hist.collect(), expected, "history")
    income = ST.export_income(hist).orderBy("position").collect()
    keys = sorted((r[0] for r in expected if r[4] < 0), reverse=True)
    assert [r.Key for r in income] == keys
    assert [r.position for r in income] == list(range(1, len(keys) + 1))
    owners = ST.export_by_owner(hist, x.statement_accounts).toPandas()
    for _, g in owners.groupby("owner"):
        g = g.sort_values("position")
        assert list(g["position"]) == list(range(1, len(g) + 1))
        assert g["Key"].tolist() == sorted(g["Key"].tolist(), reverse=True)


def test_files_are_read_by_their_headers(spark, scratch):
    """The lines are made up for the test."""
    files = {
        "a/one.csv": "Date,Description,Debit,Credit\n01/02/2024,SHOP,12.50,\n01/02/2024,SHOP,12.50,\n01/03/2024,PAY,,-5.00\n",
        "b c+d/one.csv": "Amount,Balance,Category,Description,Original Description,Date\r\n\"-1,204.50\",7,Food,Shop,SHOP 12,01/02/2024\r\nabc,7,Food,Shop,SHOP 13,01/02/2024",
        "e/one.csv": "Date,Description,Extended Details,Category,Amount\n01/04/2024,S,more,Food,1.00",
        "f/one.csv": "Date,Description,Extended Details,Amount\n01/05/2024,S,more,2.00",
        "g/one.csv": "Post Date,Transaction Date,Description,Category,Amount\n01/07/2024,01/06/2024,S,Food,-3.00",
        "a/notes.txt": "01/02/2024,NOT A STATEMENT,1.00,",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w", newline="") as f:
            f.write(text)
    layouts = [("a", "debit_credit"), ("b c+d", "original_desc"), ("e", "extended"), ("f", "extended_nocat"), ("g", "post_date"), ("h", None)]
    accounts = spark.createDataFrame(layouts, "account string, layout string")
    lines = read_folder_lines(spark, f"{scratch}/in").withColumn("line_id", F.col("line_no").cast("long"))
    run = StatementRun(TableStore(spark, f"{scratch}/tables"), StatementInputs(lines, accounts, lines))
    expected = [
        ("2024-01-0212.50SHOPa_1", "a", "SHOP", 12.5, None, None, None),
        ("2024-01-0212.50SHOPa_2", "a", "SHOP", 12.5, None, None, None),
        ("2024-01-03-5.00PAYa_1", "a", "PAY", -5.0, None, None, None),
        ("2024-01-021204.50SHOP 12b c+d_1", "b c+d", "SHOP 12", 1204.5, "Shop", "Food", None),
        ("2024-01-041.00Se_1", "e", "S", 1.0, "more", "Food", None),
        ("2024-01-052.00Sf_1", "f", "S", 2.0, "more", None, None),
        ("2024-01-063.00Sg_1", "g", "S", 3.0, None, "Food", "01/07/2024"),
    ]
    for _ in range(2):  # reading the folders again adds nothing
        history = run.import_statement_folders(f"{scratch}/in")
        got = history.select("txn_key", "account", "txn_desc", F.col("txn_amount").cast("double"), "addl_desc", "addl_cat", "addl_post_date")
        assert_same_rows(got.collect(), expected)
    assert_same_rows(ST.normalize_statements(lines, accounts).select(*history.columns).collect(), history.collect())
    rejects = ST.statement_line_rejects(lines, accounts).where("reason != 'blank'").collect()
    assert [(r.account, r.line_no, r.reason) for r in rejects] == [("b c+d", 2, "no_amount")]


def test_balance_files_keep_every_row(spark, scratch):
    """The readings are made up for the test."""
    os.makedirs(f"{scratch}/in/a")
    with open(f"{scratch}/in/a/balance.csv", "w") as f:
        f.write("balance,date\n1.50,2024-01-01\n1.50,2024-01-01\n,\nx, 01/02/2024\n")
    got = ST.balance_readings(read_folder_lines(spark, f"{scratch}/in", "balance.csv")).collect()
    assert_same_rows(got, [("a", 1, "2024-01-01", Decimal("1.50")), ("a", 2, "2024-01-01", Decimal("1.50")), ("a", 3, None, None), ("a", 4, " 01/02/2024", None)])
