"""The ledger: raw transactions with account names, uncategorised on entry.

A ledger row moves through three states: new (``txn_cat = ''``, flag
false), predicted (category set, flag still false) and confirmed (flag
true).  Only confirmed rows become labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.merge import merge_keep_stored

LEDGER_COLUMNS = ["txn_id", "account_id", "txn_name", "txn_date", "txn_amount",
                  "account_name_parent", "account_name", "txn_cat", "txn_cat_flag"]

RAW_CORE = ["txn_id", "account_id", "txn_date", "txn_name", "txn_amount"]

EDIT_COLUMNS = ["txn_cat", "txn_cat_flag", "txn_date", "txn_amount"]


def raw_union(feed_raw: DataFrame, manual_raw: DataFrame) -> DataFrame:
    """Feed and hand-typed raw transactions together (their ids never overlap)."""
    return feed_raw.unionByName(manual_raw, allowMissingColumns=True)


def orphan_transactions(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Raw transactions held back because their account is null or not known yet."""
    return raw.select(*RAW_CORE).join(accounts.select("account_id"), "account_id", "left_anti") \
        .select(*RAW_CORE)


def new_ledger_rows(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Raw rows of known accounts, enriched with names and marked uncategorised."""
    names = accounts.select("account_id", "account_name_parent", "account_name")
    return raw.select(*RAW_CORE).join(names, "account_id", "inner").select(
        "txn_id", "account_id", "txn_name", "txn_date", "txn_amount", "account_name_parent",
        "account_name", F.lit("").alias("txn_cat"), F.lit(False).alias("txn_cat_flag"))


def build_ledger(stored_ledger: DataFrame, raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Append unseen raw rows of known accounts; existing ledger rows are untouched."""
    return merge_keep_stored(stored_ledger.select(*LEDGER_COLUMNS),
                             new_ledger_rows(raw, accounts), ["txn_id"])


def apply_reviews(ledger: DataFrame, reviews: DataFrame) -> DataFrame:
    """Lay non-null review values of category, flag, date and amount over the ledger.

    Review keys missing from the ledger add nothing.  An empty review
    category does overwrite, which puts an unconfirmed row back in the
    prediction queue.
    """
    r = reviews.select("txn_id", *[F.col(c).alias(f"__r_{c}") for c in EDIT_COLUMNS])
    joined = ledger.join(r, "txn_id", "left")
    return joined.select(*[
        F.coalesce(F.col(f"__r_{c}"), F.col(c)).alias(c) if c in EDIT_COLUMNS else F.col(c)
        for c in LEDGER_COLUMNS])


def review_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ledger rows whose category, flag, date or amount differ after reviews."""
    b = before.select("txn_id", *[F.col(c).alias(f"old_{c}") for c in EDIT_COLUMNS])
    a = after.select("txn_id", *[F.col(c).alias(f"new_{c}") for c in EDIT_COLUMNS])
    joined = b.join(a, "txn_id")
    changed = F.lit(False)
    for c in EDIT_COLUMNS:
        changed = changed | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    short = {"txn_cat": "cat", "txn_cat_flag": "flag", "txn_date": "date", "txn_amount": "amount"}
    cols = ["txn_id"]
    for c in EDIT_COLUMNS:
        cols += [F.col(f"old_{c}").alias(f"old_{short[c]}"), F.col(f"new_{c}").alias(f"new_{short[c]}")]
    return joined.where(changed).select(*cols)


def confirmed_labels(ledger: DataFrame) -> DataFrame:
    """Confirmed ledger rows as labelled examples (a confirmed blank category included)."""
    return ledger.where(F.col("txn_cat_flag")).select("txn_id", "txn_name", "txn_cat")


def apply_predictions(ledger: DataFrame, predictions: DataFrame) -> DataFrame:
    """Set predicted categories on their rows; the flag stays false."""
    p = predictions.where(F.col("txn_cat").isNotNull()).select(
        "txn_id", F.col("txn_cat").alias("__pred"))
    return ledger.join(p, "txn_id", "left").select(*[
        F.coalesce(F.col("__pred"), F.col("txn_cat")).alias("txn_cat") if c == "txn_cat" else F.col(c)
        for c in LEDGER_COLUMNS])


def exclude_accounts(ledger: DataFrame, blocked_ids: DataFrame) -> DataFrame:
    """Drop ledger rows of block-listed accounts; rows with a null account id stay.

    An anti join keeps null keys, unlike ``NOT IN`` or ``~isin``.
    """
    return ledger.join(blocked_ids.select("account_id").distinct(), "account_id", "left_anti") \
        .select(*ledger.columns)


def without_accounts_like(rows: DataFrame, text: str) -> DataFrame:
    """Drop rows whose account id contains ``text`` literally; rows with a null account id stay."""
    return rows.where(~F.coalesce(F.contains("account_id", F.lit(text)), F.lit(False)))


# ---- the same results in DuckDB SQL ---------------------------------------------
# The input tables as the jobs read them: feed raw rows, hand-typed rows, accounts,
# balances, the built ledger, typed review rows and the reviewed ledger.
INPUT_CTES_SQL = r"""WITH
feed AS (
  SELECT txn_id, account_id, txn_date, txn_name, merchant_name, txn_amount, feed_cat, feed_cat_detail,
         create_dt, archive_dt, "current"
  FROM (
    SELECT r.transaction_id AS txn_id, r.account_id, r.date AS txn_date, r.name AS txn_name,
           r.merchant_name, CAST(r.amount AS DECIMAL(18,2)) AS txn_amount,
           struct_extract(r.personal_finance_category, 'primary') AS feed_cat,
           struct_extract(r.personal_finance_category, 'detailed') AS feed_cat_detail,
           CAST(timezone('UTC', f.fetched_at) AS DATE) AS create_dt,
           CAST(NULL AS DATE) AS archive_dt, TRUE AS "current",
           row_number() OVER (PARTITION BY r.transaction_id
                              ORDER BY f.fetched_at, f.fetch_id, r.rec_id DESC) AS rn
    FROM txn_records r JOIN fetch_log f ON r.fetch_id = f.fetch_id
    WHERE NOT r.pending) t
  WHERE rn = 1),
man AS (
  SELECT txn_id, account_id, txn_date, txn_name, merchant_name, txn_amount, note, entered_at,
         CAST(NULL AS DATE) AS archive_dt, TRUE AS "current"
  FROM (
    SELECT e.txn_id, e.account_id, CAST(e.txn_date AS DATE) AS txn_date, e.txn_name, e.merchant_name,
           CAST(trim(e.txn_amount) AS DECIMAL(18,2)) AS txn_amount, e.note, e.entered_at,
           row_number() OVER (PARTITION BY e.txn_id ORDER BY e.entry_id) AS rn
    FROM manual_entries e
    WHERE e.txn_id IS NOT NULL AND e.txn_id <> ''
      AND regexp_full_match(e.txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(e.txn_date AS DATE) IS NOT NULL
      AND regexp_full_match(trim(e.txn_amount), '[+-]?[0-9]+(\.[0-9]*)?')
      AND e.txn_id NOT IN (SELECT txn_id FROM feed)) t
  WHERE rn = 1),
acc AS (
  SELECT account_id, account_name, account_name_parent, account_name_ofcl, account_type,
         account_subtype, account_number
  FROM (
    SELECT s.account_id, s.name AS account_name, f.parent_name AS account_name_parent,
           s.official_name AS account_name_ofcl, s.type AS account_type,
           s.subtype AS account_subtype, s.mask AS account_number,
           row_number() OVER (PARTITION BY s.account_id ORDER BY f.fetched_at, f.fetch_id, s.snap_id) AS rn
    FROM account_snapshots s JOIN fetch_log f ON s.fetch_id = f.fetch_id) t
  WHERE rn = 1),
bal AS (
  SELECT account_id, bal_date, account_name, bal_current, bal_available, bal_limit, bal_currency_code
  FROM (
    SELECT s.account_id, CAST(timezone('UTC', f.fetched_at) AS DATE) AS bal_date, s.name AS account_name,
           CAST(struct_extract(s.balances, 'current') AS DECIMAL(18,2)) AS bal_current,
           CAST(struct_extract(s.balances, 'available') AS DECIMAL(18,2)) AS bal_available,
           CAST(struct_extract(s.balances, 'limit') AS DECIMAL(18,2)) AS bal_limit,
           struct_extract(s.balances, 'iso_currency_code') AS bal_currency_code,
           row_number() OVER (PARTITION BY s.account_id, CAST(timezone('UTC', f.fetched_at) AS DATE)
                              ORDER BY f.fetched_at, f.fetch_id, s.snap_id) AS rn
    FROM account_snapshots s JOIN fetch_log f ON s.fetch_id = f.fetch_id
    WHERE s.balances IS NOT NULL) t
  WHERE rn = 1),
raw AS (
  SELECT txn_id, account_id, txn_date, txn_name, txn_amount FROM feed
  UNION ALL
  SELECT txn_id, account_id, txn_date, txn_name, txn_amount FROM man),
led AS (
  SELECT r.txn_id, r.account_id, r.txn_name, r.txn_date, r.txn_amount, a.account_name_parent,
         a.account_name, '' AS txn_cat, FALSE AS txn_cat_flag
  FROM raw r JOIN acc a ON r.account_id = a.account_id),
hdr AS (
  SELECT c.tab, c.pulled_at, c.row_no AS header_row, c.cells AS header
  FROM review_cells c
  JOIN (SELECT tab, pulled_at, min(row_no) AS m FROM review_cells WHERE len(cells) = 7 GROUP BY tab, pulled_at) h
    ON c.tab = h.tab AND c.pulled_at = h.pulled_at AND c.row_no = h.m),
grid AS (
  SELECT c.grid_row_id, c.tab, c.pulled_at, c.row_no, c.cells,
         CASE WHEN coalesce(list_position(h.header, 'Date'), 0) > 0 THEN c.cells[list_position(h.header, 'Date')] END AS g_date,
         CASE WHEN coalesce(list_position(h.header, 'Amount'), 0) > 0 THEN c.cells[list_position(h.header, 'Amount')] END AS g_amount,
         CASE WHEN coalesce(list_position(h.header, 'Description'), 0) > 0 THEN c.cells[list_position(h.header, 'Description')] END AS g_desc,
         CASE WHEN coalesce(list_position(h.header, 'Account'), 0) > 0 THEN c.cells[list_position(h.header, 'Account')] END AS g_account,
         CASE WHEN coalesce(list_position(h.header, 'Category'), 0) > 0 THEN c.cells[list_position(h.header, 'Category')] END AS g_cat,
         CASE WHEN coalesce(list_position(h.header, 'Complete'), 0) > 0 THEN c.cells[list_position(h.header, 'Complete')] END AS g_complete,
         CASE WHEN coalesce(list_position(h.header, 'Key'), 0) > 0 THEN c.cells[list_position(h.header, 'Key')] END AS g_key
  FROM review_cells c JOIN hdr h ON c.tab = h.tab AND c.pulled_at = h.pulled_at AND c.row_no > h.header_row),
typed AS (
  SELECT g_key AS txn_id,
         CASE WHEN try_cast(g_date AS DOUBLE) IS NOT NULL AND NOT isnan(try_cast(g_date AS DOUBLE))
              THEN DATE '1899-12-30' + CAST(floor(try_cast(g_date AS DOUBLE)) AS INTEGER) END AS txn_date,
         CASE WHEN regexp_full_match(g_amount, '[+-]?[0-9]+(\.[0-9]*)?')
              THEN CAST(g_amount AS DECIMAL(18,2)) END AS txn_amount,
         g_desc AS txn_name, g_account AS account_name_parent, g_cat AS txn_cat,
         CASE WHEN g_complete = 'True' THEN TRUE WHEN g_complete = 'False' THEN FALSE END AS txn_cat_flag,
         pulled_at, tab, row_no
  FROM grid WHERE len(cells) = 7 AND g_key IS NOT NULL AND g_key <> ''),
rev AS (
  SELECT txn_id, txn_date, txn_amount, txn_name, account_name_parent, txn_cat, txn_cat_flag
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY pulled_at DESC, tab DESC, row_no DESC) AS rn
        FROM typed) t
  WHERE rn = 1),
app AS (
  SELECT l.txn_id, l.account_id, l.txn_name, coalesce(r.txn_date, l.txn_date) AS txn_date,
         coalesce(r.txn_amount, l.txn_amount) AS txn_amount, l.account_name_parent, l.account_name,
         coalesce(r.txn_cat, l.txn_cat) AS txn_cat, coalesce(r.txn_cat_flag, l.txn_cat_flag) AS txn_cat_flag
  FROM led l LEFT JOIN rev r ON l.txn_id = r.txn_id)
"""


# ---- the same results in DuckDB SQL ---------------------------------------------
# Naive statements of the rules above, over the input tables registered as
# views under their own names; the tests compare the jobs with them.

ORPHAN_TRANSACTIONS_SQL = INPUT_CTES_SQL + r"""
SELECT txn_id, account_id, txn_date, txn_name, txn_amount FROM raw
WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM acc)
"""

BUILD_LEDGER_SQL = INPUT_CTES_SQL + r"""
SELECT * FROM led
"""

APPLY_REVIEWS_SQL = INPUT_CTES_SQL + r"""
SELECT * FROM app
"""

REVIEW_CHANGES_SQL = INPUT_CTES_SQL + r"""
SELECT b.txn_id, b.txn_cat AS old_cat, a.txn_cat AS new_cat, b.txn_cat_flag AS old_flag,
       a.txn_cat_flag AS new_flag, b.txn_date AS old_date, a.txn_date AS new_date,
       b.txn_amount AS old_amount, a.txn_amount AS new_amount
FROM led b JOIN app a ON a.txn_id = b.txn_id
WHERE b.txn_cat IS DISTINCT FROM a.txn_cat OR b.txn_cat_flag IS DISTINCT FROM a.txn_cat_flag
   OR b.txn_date IS DISTINCT FROM a.txn_date OR b.txn_amount IS DISTINCT FROM a.txn_amount
"""

UPDATE_LABELS_SQL = INPUT_CTES_SQL + r"""
SELECT txn_id, txn_name, txn_cat FROM app WHERE txn_cat_flag
"""

EXCLUDE_SAVINGS_ACCOUNTS_SQL = INPUT_CTES_SQL + r"""
SELECT * FROM led WHERE account_id IS NULL
   OR account_id NOT IN (SELECT account_id FROM acc WHERE account_subtype = 'savings')
"""
