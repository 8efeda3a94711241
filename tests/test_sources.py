"""Readers: hand-kept CSV by header name, and folders of Parquet files with differing columns.

The small frames written here are made up for the tests.
"""

import os

import pandas as pd

from ledgerline.sources.tables import manual_entries_from_csv, read_table_dir, read_text_csv


def test_manual_entries_round_trip_through_csv(spark, data_root, scratch):
    src = pd.read_parquet(os.path.join(data_root, "sf0.001", "manual_entries.parquet")).sort_values("entry_id")
    folder = os.path.join(scratch, "manual")
    os.makedirs(folder)
    half = len(src) // 2
    # columns in another order than the reader's, plus a column it does not know
    cols = ["note", "txn_id", "txn_amount", "account_id", "txn_date", "txn_name", "merchant_name", "entered_at"]
    src.iloc[:half][cols].assign(extra="x").to_csv(os.path.join(folder, "a.csv"), index=False)
    src.iloc[half:][cols].assign(extra="y").to_csv(os.path.join(folder, "b.csv"), index=False)
    open(os.path.join(folder, ".DS_Store"), "w").write("not a table")
    got = manual_entries_from_csv(spark, folder).orderBy("entry_id").toPandas()
    assert got["entry_id"].tolist() == list(range(len(src)))
    for c in cols:
        expected = [None if v in ("", None) else v for v in src[c].tolist()]
        actual = [None if v in ("", None) else v for v in got[c].tolist()]
        assert actual == expected, c


def test_text_csv_keeps_text(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    pd.DataFrame({"txn_amount": ["1,204.10", "007"], "txn_date": ["n/a", "2024-01-01"]}).to_csv(
        os.path.join(folder, "x.csv"), index=False)
    rows = read_text_csv(spark, folder, ["txn_date", "txn_amount", "missing"]).collect()
    assert sorted(tuple(r) for r in rows) == [("2024-01-01", "007", None), ("n/a", "1,204.10", None)]


def test_table_dir_aligns_columns(spark, scratch):
    folder = os.path.join(scratch, "dir")
    os.makedirs(folder)
    pd.DataFrame({"txn_key": ["a"], "txn_amount": [1.0]}).to_parquet(os.path.join(folder, "one.parquet"))
    pd.DataFrame({"txn_key": ["b"], "txn_cat": ["Food"]}).to_parquet(os.path.join(folder, "two.parquet"))
    open(os.path.join(folder, ".DS_Store"), "w").write("not a table")
    rows = read_table_dir(spark, folder).select("txn_key", "txn_amount", "txn_cat").collect()
    assert sorted(tuple(r) for r in rows) == [("a", 1.0, None), ("b", None, "Food")]
