"""Spending and activity reports over the ledger and raw transactions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.merge import first_per_key
from ledgerline.schemas import MONEY
from ledgerline.plans.ledger import INPUT_CTES_SQL


def category_spend(ledger: DataFrame) -> DataFrame:
    """How often and how much is spent per category and month ('' and null are groups)."""
    return (ledger.where(F.col("txn_date").isNotNull())
            .withColumn("month", F.trunc("txn_date", "month").cast("date"))
            .groupBy("txn_cat", "month")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.coalesce(F.sum("txn_amount"), F.lit(0)).cast(MONEY).alias("spend")))


def last_purchase(ledger: DataFrame) -> DataFrame:
    """Latest purchase date and purchase count per exact store name."""
    return (ledger.where(F.col("txn_name").isNotNull()).groupBy("txn_name")
            .agg(F.max("txn_date").alias("last_date"), F.count(F.lit(1)).alias("purchases")))


def account_activity_summary(ledger: DataFrame) -> DataFrame:
    """Per account: count, money out, money in, first and last dates."""
    amt = F.col("txn_amount")
    return (ledger.groupBy("account_id")
            .agg(F.first("account_name_parent", ignorenulls=True).alias("account_name_parent"),
                 F.first("account_name", ignorenulls=True).alias("account_name"),
                 F.count(F.lit(1)).alias("txn_count"),
                 F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast(MONEY).alias("money_out"),
                 F.coalesce(-F.sum(F.when(amt < 0, amt)), F.lit(0)).cast(MONEY).alias("money_in"),
                 F.min("txn_date").alias("first_date"), F.max("txn_date").alias("last_date")))


def latest_transactions(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent raw transactions (null dates last, ties by id).

    ``orderBy().limit()`` is planned as a distributed top-k; only ``n`` rows
    reach the final numbering.
    """
    top = raw.orderBy(F.col("txn_date").desc_nulls_last(), F.col("txn_id").asc()).limit(n)
    w = Window.orderBy(F.col("txn_date").desc_nulls_last(), F.col("txn_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "txn_id", "txn_date", "txn_name", "txn_amount")


def find_by_name(raw: DataFrame, name: str) -> DataFrame:
    """Raw transactions whose description equals ``name`` exactly."""
    return raw.where(F.col("txn_name") == F.lit(name)).select(
        "txn_id", "account_id", "txn_date", "txn_name", "txn_amount")


def transactions_in_window(raw: DataFrame, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Raw transactions dated in ``[start, end]``; a reversed window is an error.

    The window ends today (UTC) and begins 30 days before its end unless told otherwise.
    """
    end = end or _dt.datetime.now(_dt.timezone.utc).date()
    start = start or end - _dt.timedelta(days=30)
    if end < start:
        raise ValueError(f"window end {end} is before its start {start}")
    return raw.where(F.col("txn_date").between(F.lit(start), F.lit(end))).drop("raw_data")


def name_stores(ledger: DataFrame, delivered: DataFrame, manual: DataFrame) -> DataFrame:
    """Ledger rows with their store.

    That is the merchant name of the transaction itself, else the one that
    most rows of the same description have (a tie goes to the smallest), else
    the description.  ``delivered`` and ``manual`` hold ``txn_id`` and ``merchant_name``.
    """
    typed = manual.where(F.col("merchant_name").rlike(r"(?U)\S"))
    own = delivered.select("txn_id", "merchant_name").unionByName(typed.select("txn_id", "merchant_name"))
    rows = ledger.select("txn_id", "txn_name", "txn_date", "txn_amount").join(own, "txn_id", "left").checkpoint()
    counts = rows.where("txn_name is not null and merchant_name is not null").groupBy("txn_name", "merchant_name").agg(F.count(F.lit(1)).alias("rows"))
    usual = first_per_key(counts, ["txn_name"], [F.col("rows").desc(), F.col("merchant_name")]).select("txn_name", F.col("merchant_name").alias("usual"))
    return rows.join(usual, "txn_name", "left").select("txn_id", "txn_name", "txn_date", "txn_amount", F.coalesce("merchant_name", "usual", "txn_name").alias("store"))


# ---- the same results in DuckDB SQL ---------------------------------------------
# Naive statements of the rules above, over the input tables registered as
# views under their own names; the tests compare the jobs with them.

LATEST_TRANSACTIONS_SQL = INPUT_CTES_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY txn_date DESC NULLS LAST, txn_id) AS INTEGER) AS position,
       txn_id, txn_date, txn_name, txn_amount
FROM feed ORDER BY txn_date DESC NULLS LAST, txn_id LIMIT 5
"""

FIND_BY_NAME_SQL = INPUT_CTES_SQL + r"""
SELECT txn_id, account_id, txn_date, txn_name, txn_amount FROM feed WHERE txn_name = 'Interest payment'
"""

TRANSACTIONS_IN_WINDOW_SQL = INPUT_CTES_SQL + r"""
SELECT * FROM feed WHERE txn_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
"""
