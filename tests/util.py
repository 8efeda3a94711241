"""Helpers: run DuckDB SQL over a data folder and compare row multisets."""

from __future__ import annotations

import datetime
import decimal

import duckdb

INPUT_TABLES = ["txn_records", "fetch_log", "account_snapshots", "account_ref", "review_cells",
                "statement_accounts", "statement_lines", "balance_files", "budget_history",
                "manual_entries"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same_rows(got, expected, label=""):
    g, e = rows(got), rows(expected)
    if g != e:
        only_g = [r for r in g if r not in set(e)][:3]
        only_e = [r for r in e if r not in set(g)][:3]
        raise AssertionError(f"{label}: {len(g)} rows against {len(e)} expected;"
                             f" only ours {only_g}; only expected {only_e}")
