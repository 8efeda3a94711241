"""Declared schemas of the input and stored tables.

Money is ``DECIMAL(18,2)`` so sums do not depend on partition order; text
keeps ``''`` distinct from null (``''`` is "uncategorised").
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType,
    LongType, StringType, StructField, StructType, TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# A feed transaction record as delivered in a page (nested parts declared).
TXN_RECORD = _schema(
    ("rec_id", LongType()), ("fetch_id", LongType()), ("page_no", IntegerType()),
    ("page_pos", IntegerType()), ("transaction_id", StringType()), ("account_id", StringType()),
    ("date", DateType()), ("authorized_date", DateType()), ("name", StringType()),
    ("merchant_name", StringType()), ("amount", DoubleType()), ("iso_currency_code", StringType()),
    ("pending", BooleanType()), ("pending_transaction_id", StringType()),
    ("category", ArrayType(StringType())),
    ("personal_finance_category", _schema(("primary", StringType()), ("detailed", StringType()))),
    ("payment_channel", StringType()), ("extra", StringType()),
)

FETCH_LOG = _schema(
    ("fetch_id", LongType()), ("parent_name", StringType()), ("fetched_at", TimestampType()),
    ("window_start", DateType()), ("window_end", DateType()), ("with_balances", BooleanType()),
    ("status", StringType()), ("error_code", StringType()), ("total_transactions", LongType()),
    ("pages", IntegerType()),
)

BALANCES_STRUCT = _schema(
    ("current", DoubleType()), ("available", DoubleType()), ("limit", DoubleType()),
    ("iso_currency_code", StringType()),
)

ACCOUNT_SNAPSHOT = _schema(
    ("snap_id", LongType()), ("fetch_id", LongType()), ("account_id", StringType()),
    ("name", StringType()), ("official_name", StringType()), ("type", StringType()),
    ("subtype", StringType()), ("mask", StringType()), ("balances", BALANCES_STRUCT),
)

ACCOUNT_REF = _schema(
    ("account_name_parent", StringType()), ("account_sheet", StringType()),
    ("account_txns_include", BooleanType()),
)

REVIEW_CELLS = _schema(
    ("grid_row_id", LongType()), ("pulled_at", TimestampType()), ("tab", StringType()),
    ("row_no", IntegerType()), ("cells", ArrayType(StringType())),
)

STATEMENT_ACCOUNTS = _schema(
    ("account", StringType()), ("account_name", StringType()), ("account_type", StringType()),
    ("balance_type", StringType()), ("layout", StringType()),
)

STATEMENT_LINES = _schema(
    ("line_id", LongType()), ("account", StringType()), ("file_name", StringType()),
    ("line_no", IntegerType()), ("line", StringType()),
)

BALANCE_FILES = _schema(
    ("row_id", LongType()), ("account", StringType()), ("file_name", StringType()),
    ("row_no", IntegerType()), ("date", StringType()), ("balance", DoubleType()),
)

BUDGET_HISTORY = _schema(
    ("row_id", LongType()), ("txn_date", DateType()), ("txn_desc", StringType()),
    ("txn_amount", DoubleType()), ("txn_cat", StringType()),
)

# Hand-typed entries arrive as text in every column and are typed by name.
MANUAL_ENTRIES = _schema(
    ("entry_id", LongType()), ("txn_id", StringType()), ("account_id", StringType()),
    ("txn_date", StringType()), ("txn_name", StringType()), ("txn_amount", StringType()),
    ("merchant_name", StringType()), ("note", StringType()), ("entered_at", StringType()),
)

INPUT_SCHEMAS = {
    "txn_records": TXN_RECORD,
    "fetch_log": FETCH_LOG,
    "account_snapshots": ACCOUNT_SNAPSHOT,
    "account_ref": ACCOUNT_REF,
    "review_cells": REVIEW_CELLS,
    "statement_accounts": STATEMENT_ACCOUNTS,
    "statement_lines": STATEMENT_LINES,
    "balance_files": BALANCE_FILES,
    "budget_history": BUDGET_HISTORY,
    "manual_entries": MANUAL_ENTRIES,
}

# ---- stored tables -------------------------------------------------------

RAW_TRANSACTIONS = _schema(
    ("txn_id", StringType()), ("account_id", StringType()), ("txn_date", DateType()),
    ("txn_name", StringType()), ("merchant_name", StringType()), ("txn_amount", MONEY),
    ("feed_cat", StringType()), ("feed_cat_detail", StringType()), ("create_dt", DateType()),
    ("raw_data", StringType()), ("archive_dt", DateType()), ("current", BooleanType()),
)

MANUAL_TRANSACTIONS = _schema(
    ("txn_id", StringType()), ("account_id", StringType()), ("txn_date", DateType()),
    ("txn_name", StringType()), ("merchant_name", StringType()), ("txn_amount", MONEY),
    ("note", StringType()), ("entered_at", StringType()), ("archive_dt", DateType()),
    ("current", BooleanType()),
)

ACCOUNTS = _schema(
    ("account_id", StringType()), ("account_name", StringType()),
    ("account_name_parent", StringType()), ("account_name_ofcl", StringType()),
    ("account_type", StringType()), ("account_subtype", StringType()),
    ("account_number", StringType()),
)

RAW_BALANCES = _schema(
    ("account_id", StringType()), ("bal_date", DateType()), ("account_name", StringType()),
    ("bal_current", MONEY), ("bal_available", MONEY), ("bal_limit", MONEY),
    ("bal_currency_code", StringType()), ("raw_data", StringType()),
)

LEDGER = _schema(
    ("txn_id", StringType()), ("account_id", StringType()), ("txn_name", StringType()),
    ("txn_date", DateType()), ("txn_amount", MONEY), ("account_name_parent", StringType()),
    ("account_name", StringType()), ("txn_cat", StringType()), ("txn_cat_flag", BooleanType()),
)

REVIEWS = _schema(
    ("txn_id", StringType()), ("txn_date", DateType()), ("txn_amount", MONEY),
    ("txn_name", StringType()), ("account_name_parent", StringType()),
    ("txn_cat", StringType()), ("txn_cat_flag", BooleanType()),
)

LABELS = _schema(("txn_id", StringType()), ("txn_name", StringType()), ("txn_cat", StringType()))

BALANCE_HISTORY = _schema(
    ("account_name_parent", StringType()), ("bal_date", DateType()), ("bal_processed", MONEY), ("run_date", DateType()),
)

STATEMENT_HISTORY = _schema(
    ("txn_key", StringType()), ("account", StringType()), ("txn_date", DateType()),
    ("txn_desc", StringType()), ("txn_amount", MONEY), ("txn_cat", StringType()),
    ("txn_cond_fmt", StringType()), ("new_flag", BooleanType()), ("addl_desc", StringType()),
    ("addl_cat", StringType()), ("addl_post_date", StringType()),
)

# Normalised rows of statement files, with their place in the file.
PROCESSED_STATEMENTS = StructType([StructField("file_name", StringType()), StructField("line_no", IntegerType()), *STATEMENT_HISTORY.fields])

BALANCE_READINGS = _schema(
    ("account", StringType()), ("bal_date", DateType()), ("balance", MONEY),
)
