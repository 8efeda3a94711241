"""Data-quality clean-up and profiling of the feed records and reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.groups import purge_repeats, repeat_histogram
from ledgerline.operators.merge import first_per_key

REPEAT_KEY = ["account_id", "name", "amount"]
RECORD_COLUMNS = ["transaction_id", "account_id", "date", "name", "amount"]


def posted_once(records: DataFrame) -> DataFrame:
    """Posted records, one per transaction id (the lowest rec_id)."""
    return first_per_key(records.where(~F.col("pending")), ["transaction_id"], [F.col("rec_id")])


def drop_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose ``column`` is one of ``values``; null values are kept.

    The list is joined as a table (an anti join keeps null keys), so it may
    be long without growing the plan.
    """
    if not values:
        return df
    block = df.sparkSession.createDataFrame([(v,) for v in values], f"`{column}` string")
    return df.join(F.broadcast(block), column, "left_anti").select(*df.columns)


def clean_transactions(records: DataFrame, drop_ids: Sequence[str] = (),
                       drop_names: Sequence[str] = ("Interest payment",)) -> DataFrame:
    """Drop listed ids, keep one record per id, purge repeated charges, drop listed names."""
    posted = drop_values(records.where(~F.col("pending")), "transaction_id", list(drop_ids))
    once = first_per_key(posted, ["transaction_id"], [F.col("rec_id")])
    unique = purge_repeats(once, REPEAT_KEY, keep="none")
    return drop_values(unique, "name", list(drop_names)).select(*RECORD_COLUMNS)


def dedup_repeats_keep_first(records: DataFrame) -> DataFrame:
    """Collapse repeated charges to their first record (rows with a null key all stay)."""
    once = posted_once(records)
    return purge_repeats(once, REPEAT_KEY, keep="first", order=[F.col("rec_id")]) \
        .select(*RECORD_COLUMNS)


def record_repeat_histogram(records: DataFrame) -> DataFrame:
    """Rows in repeat groups of each size on account, name and amount."""
    return repeat_histogram(posted_once(records), REPEAT_KEY)


def profile_table(df: DataFrame) -> DataFrame:
    """Row count and non-null count of every top-level column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                 F.col(f"__nn{i}").alias("non_null"))
        for i, c in enumerate(df.columns)])).alias("__c")
    return one.select(F.col("__rows").alias("row_count"), stack).select(
        "__c.column_name", F.col("__c.position").cast("int").alias("position"),
        F.col("row_count").cast("bigint"), F.col("__c.non_null").cast("bigint").alias("non_null"))


# ---- the same results in DuckDB SQL ---------------------------------------------
# Naive statements of the rules above, over the input tables registered as
# views under their own names; the tests compare the jobs with them.

CLEAN_TRANSACTIONS_SQL = r"""WITH once AS (
  SELECT transaction_id, account_id, date, name, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY rec_id) AS rn
    FROM txn_records WHERE NOT pending) t WHERE rn = 1),
uniq AS (
  SELECT * FROM once o WHERE account_id IS NOT NULL AND name IS NOT NULL AND amount IS NOT NULL
    AND (SELECT count(*) FROM once p WHERE p.account_id = o.account_id AND p.name = o.name
         AND p.amount = o.amount) = 1)
SELECT * FROM uniq WHERE name IS NULL OR name <> 'Interest payment'
"""

DEDUP_REPEATS_KEEP_FIRST_SQL = r"""WITH once AS (
  SELECT transaction_id, account_id, date, name, amount, rec_id FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY rec_id) AS rn
    FROM txn_records WHERE NOT pending) t WHERE rn = 1)
SELECT transaction_id, account_id, date, name, amount FROM once o
WHERE account_id IS NULL OR name IS NULL OR amount IS NULL
   OR rec_id = (SELECT min(rec_id) FROM once p WHERE p.account_id = o.account_id AND p.name = o.name
                AND p.amount = o.amount)
"""

REPEAT_HISTOGRAM_SQL = r"""WITH once AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY rec_id) AS rn
    FROM txn_records WHERE NOT pending) t WHERE rn = 1),
g AS (SELECT count(*) AS n FROM once WHERE account_id IS NOT NULL AND name IS NOT NULL AND amount IS NOT NULL
      GROUP BY account_id, name, amount)
SELECT n AS group_size, sum(n) AS "rows" FROM g GROUP BY n
"""

PROFILE_TXN_RECORDS_SQL = r"""SELECT 'rec_id' AS column_name, 0 AS position, count(*) AS row_count, count("rec_id") AS non_null FROM txn_records
UNION ALL
SELECT 'fetch_id' AS column_name, 1 AS position, count(*) AS row_count, count("fetch_id") AS non_null FROM txn_records
UNION ALL
SELECT 'page_no' AS column_name, 2 AS position, count(*) AS row_count, count("page_no") AS non_null FROM txn_records
UNION ALL
SELECT 'page_pos' AS column_name, 3 AS position, count(*) AS row_count, count("page_pos") AS non_null FROM txn_records
UNION ALL
SELECT 'transaction_id' AS column_name, 4 AS position, count(*) AS row_count, count("transaction_id") AS non_null FROM txn_records
UNION ALL
SELECT 'account_id' AS column_name, 5 AS position, count(*) AS row_count, count("account_id") AS non_null FROM txn_records
UNION ALL
SELECT 'date' AS column_name, 6 AS position, count(*) AS row_count, count("date") AS non_null FROM txn_records
UNION ALL
SELECT 'authorized_date' AS column_name, 7 AS position, count(*) AS row_count, count("authorized_date") AS non_null FROM txn_records
UNION ALL
SELECT 'name' AS column_name, 8 AS position, count(*) AS row_count, count("name") AS non_null FROM txn_records
UNION ALL
SELECT 'merchant_name' AS column_name, 9 AS position, count(*) AS row_count, count("merchant_name") AS non_null FROM txn_records
UNION ALL
SELECT 'amount' AS column_name, 10 AS position, count(*) AS row_count, count("amount") AS non_null FROM txn_records
UNION ALL
SELECT 'iso_currency_code' AS column_name, 11 AS position, count(*) AS row_count, count("iso_currency_code") AS non_null FROM txn_records
UNION ALL
SELECT 'pending' AS column_name, 12 AS position, count(*) AS row_count, count("pending") AS non_null FROM txn_records
UNION ALL
SELECT 'pending_transaction_id' AS column_name, 13 AS position, count(*) AS row_count, count("pending_transaction_id") AS non_null FROM txn_records
UNION ALL
SELECT 'category' AS column_name, 14 AS position, count(*) AS row_count, count("category") AS non_null FROM txn_records
UNION ALL
SELECT 'personal_finance_category' AS column_name, 15 AS position, count(*) AS row_count, count("personal_finance_category") AS non_null FROM txn_records
UNION ALL
SELECT 'payment_channel' AS column_name, 16 AS position, count(*) AS row_count, count("payment_channel") AS non_null FROM txn_records
UNION ALL
SELECT 'extra' AS column_name, 17 AS position, count(*) AS row_count, count("extra") AS non_null FROM txn_records
"""
