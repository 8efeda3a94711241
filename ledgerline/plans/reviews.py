"""The review spreadsheet: importing pulled cells and exporting review tabs.

A pull is one read of one tab, ``(tab, pulled_at)``.  Its header is the
lowest-numbered row with exactly seven cells; later seven-cell rows are
data, with each value named by the header cell in the same position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import (
    date_to_serial, parse_flag, plain_decimal, plain_decimal_text, serial_to_date,
)
from ledgerline.operators.merge import first_per_key, upsert
from ledgerline.operators.ordering import with_positions
from ledgerline.plans.ledger import INPUT_CTES_SQL

# The review grid's columns, in the order the export writes them.
GRID_HEADER = ["Date", "Amount", "Description", "Account", "Category", "Complete", "Key"]
GRID_WIDTH = len(GRID_HEADER)

REVIEW_COLUMNS = ["txn_id", "txn_date", "txn_amount", "txn_name", "account_name_parent",
                  "txn_cat", "txn_cat_flag"]

PULL = ["tab", "pulled_at"]


def pull_headers(cells: DataFrame) -> DataFrame:
    """Per pull, the row number and cells of its header row (pulls without one are absent).

    A grouped aggregate with a partial step map-side, so one very long pull
    never sits in a single task.
    """
    return (cells.where(F.size("cells") == GRID_WIDTH).groupBy(*PULL)
            .agg(F.min(F.struct("row_no", "cells")).alias("__h"))
            .select(*PULL, F.col("__h.row_no").alias("header_row"),
                    F.col("__h.cells").alias("header")))


def _field(name: str):
    idx = F.array_position(F.col("header"), F.lit(name))
    return F.when(idx > 0, F.try_element_at(F.col("cells"), idx.cast("int")))


def grid_rows(cells: DataFrame) -> DataFrame:
    """Every row after its pull's header, with the header's named fields (as text)."""
    headed = cells.join(pull_headers(cells), PULL, "inner").where(F.col("row_no") > F.col("header_row"))
    return headed.select(
        "grid_row_id", "tab", "pulled_at", "row_no", "cells",
        (F.size("cells") == GRID_WIDTH).alias("full_width"),
        *[_field(n).alias(f"g_{n}") for n in GRID_HEADER])


def typed_review_rows(cells: DataFrame) -> DataFrame:
    """All seven-cell data rows with a non-empty key, typed (pull columns kept)."""
    rows = grid_rows(cells).where(F.col("full_width"))
    rows = rows.where(F.col("g_Key").isNotNull() & (F.col("g_Key") != ""))
    return rows.select(
        F.col("g_Key").alias("txn_id"),
        serial_to_date(F.col("g_Date").try_cast("double")).alias("txn_date"),
        plain_decimal("g_Amount").alias("txn_amount"),
        F.col("g_Description").alias("txn_name"),
        F.col("g_Account").alias("account_name_parent"),
        F.col("g_Category").alias("txn_cat"),
        parse_flag("g_Complete").alias("txn_cat_flag"),
        "pulled_at", "tab", "row_no")


def latest_reviews(cells: DataFrame) -> DataFrame:
    """One review per key: latest pull, then greatest tab, then largest row."""
    rows = typed_review_rows(cells)
    best = first_per_key(rows, ["txn_id"], [F.col("pulled_at").desc(), F.col("tab").desc(),
                                           F.col("row_no").desc()])
    return best.select(*REVIEW_COLUMNS)


def import_reviews(stored_reviews: DataFrame, cells: DataFrame) -> DataFrame:
    """Upsert the latest review of every key into the stored reviews."""
    return upsert(stored_reviews.select(*REVIEW_COLUMNS), latest_reviews(cells), ["txn_id"])


def dedup_prefer_confirmed(cells: DataFrame) -> DataFrame:
    """One review row per key, confirmed over unconfirmed over unknown, earliest first."""
    rows = typed_review_rows(cells)
    flag_rank = F.when(F.col("txn_cat_flag"), 0).when(~F.col("txn_cat_flag"), 1).otherwise(2)
    best = first_per_key(rows, ["txn_id"], [flag_rank, F.col("pulled_at"), F.col("tab"),
                                           F.col("row_no")])
    return best.select(*REVIEW_COLUMNS)


def review_grid_rejects(cells: DataFrame, ledger_ids: DataFrame) -> DataFrame:
    """Grid rows the import cannot use fully, with the first reason.

    Rows of pulls without a header are all reported; in other pulls, rows
    after the header are checked for width, key, date, amount and flag.
    """
    headers = pull_headers(cells)
    no_header = cells.join(headers, PULL, "left_anti").select(
        "grid_row_id", "tab", "pulled_at", "row_no", F.lit("no_header").alias("reason"))
    rows = grid_rows(cells)
    known = ledger_ids.select(F.col("txn_id").alias("g_Key"), F.lit(True).alias("__known"))
    checked = rows.join(known, "g_Key", "left")
    date_num = F.col("g_Date").try_cast("double")
    reason = (F.when(~F.col("full_width"), F.lit("width"))
              .when(F.col("g_Key").isNull() | (F.col("g_Key") == ""), F.lit("empty_key"))
              .when(F.col("__known").isNull(), F.lit("unknown_key"))
              .when(date_num.isNull() | F.isnan(date_num), F.lit("bad_date"))
              .when(~F.coalesce(plain_decimal_text("g_Amount"), F.lit(False)), F.lit("bad_amount"))
              .when(parse_flag("g_Complete").isNull(), F.lit("bad_flag")))
    bad = checked.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "grid_row_id", "tab", "pulled_at", "row_no", "reason")
    return no_header.unionByName(bad)


def clean_reviews(preferred: DataFrame) -> DataFrame:
    """Drop review rows repeated on parent, name and amount (and rows with a null there)."""
    from ledgerline.operators.groups import purge_repeats
    return purge_repeats(preferred, ["account_name_parent", "txn_name", "txn_amount"], keep="none")


# ---- export ----------------------------------------------------------------

def export_reviews(ledger: DataFrame, account_ref: DataFrame) -> DataFrame:
    """Ledger rows of included parents that have a tab, numbered newest first per tab."""
    ref = account_ref.where(F.col("account_sheet").isNotNull() & F.col("account_txns_include")) \
        .select("account_name_parent", F.col("account_sheet").alias("tab"))
    kept = ledger.join(ref, "account_name_parent", "inner")
    numbered = with_positions(kept, [F.col("txn_date").desc(), F.col("txn_id").asc()],
                              group_by=["tab"])
    return numbered.select(
        "tab", F.col("position").cast("int").alias("position"),
        F.col("txn_date").alias("Date"), F.col("txn_amount").alias("Amount"),
        F.col("txn_name").alias("Description"), F.col("account_name_parent").alias("Account"),
        F.col("txn_cat").alias("Category"), F.col("txn_cat_flag").alias("Complete"),
        F.col("txn_id").alias("Key"))


def _text(c):
    return F.coalesce(F.col(c), F.lit(""))


def export_review_grid(exported: DataFrame) -> DataFrame:
    """Review tabs in the grid's own text form: serial dates and 'True'/'False'.

    Importing this output and applying it leaves the ledger unchanged.
    """
    header = exported.select("tab").distinct().select(
        "tab", F.lit(1).alias("row_no"), F.array(*[F.lit(h) for h in GRID_HEADER]).alias("cells"))
    amount = F.col("Amount").cast("string")
    data = exported.select(
        "tab", (F.col("position") + 1).cast("int").alias("row_no"),
        F.array(
            F.coalesce(date_to_serial("Date").cast("string"), F.lit("")),
            F.coalesce(amount, F.lit("")),
            _text("Description"), _text("Account"), _text("Category"),
            F.when(F.col("Complete"), F.lit("True")).otherwise(F.lit("False")),
            _text("Key")).alias("cells"))
    return header.unionByName(data)


# ---- the same results in DuckDB SQL ---------------------------------------------
# Naive statements of the rules above, over the input tables registered as
# views under their own names; the tests compare the jobs with them.

IMPORT_REVIEWS_SQL = INPUT_CTES_SQL + r"""
SELECT * FROM rev
"""

DEDUP_PREFER_CONFIRMED_SQL = INPUT_CTES_SQL + r"""
SELECT txn_id, txn_date, txn_amount, txn_name, account_name_parent, txn_cat, txn_cat_flag FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY
      CASE WHEN txn_cat_flag THEN 0 WHEN NOT txn_cat_flag THEN 1 ELSE 2 END, pulled_at, tab, row_no) AS rn
  FROM typed) t WHERE rn = 1
"""

CLEAN_REVIEWS_SQL = INPUT_CTES_SQL + r""",
pref AS (
SELECT txn_id, txn_date, txn_amount, txn_name, account_name_parent, txn_cat, txn_cat_flag FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY
      CASE WHEN txn_cat_flag THEN 0 WHEN NOT txn_cat_flag THEN 1 ELSE 2 END, pulled_at, tab, row_no) AS rn
  FROM typed) t WHERE rn = 1)
SELECT * FROM pref p WHERE account_name_parent IS NOT NULL AND txn_name IS NOT NULL AND txn_amount IS NOT NULL
  AND (SELECT count(*) FROM pref q WHERE q.account_name_parent = p.account_name_parent
       AND q.txn_name = p.txn_name AND q.txn_amount = p.txn_amount) = 1
"""

REVIEW_GRID_REJECTS_SQL = INPUT_CTES_SQL + r"""
SELECT grid_row_id, tab, pulled_at, row_no, 'no_header' AS reason FROM review_cells c
WHERE NOT EXISTS (SELECT 1 FROM hdr h WHERE h.tab = c.tab AND h.pulled_at = c.pulled_at)
UNION ALL
SELECT grid_row_id, tab, pulled_at, row_no, reason FROM (
  SELECT g.*, CASE
    WHEN len(g.cells) <> 7 THEN 'width'
    WHEN g.g_key IS NULL OR g.g_key = '' THEN 'empty_key'
    WHEN g.g_key NOT IN (SELECT txn_id FROM led) THEN 'unknown_key'
    WHEN try_cast(g.g_date AS DOUBLE) IS NULL OR isnan(try_cast(g.g_date AS DOUBLE)) THEN 'bad_date'
    WHEN g.g_amount IS NULL OR NOT regexp_full_match(g.g_amount, '[+-]?[0-9]+(\.[0-9]*)?') THEN 'bad_amount'
    WHEN g.g_complete IS NULL OR g.g_complete NOT IN ('True', 'False') THEN 'bad_flag'
  END AS reason FROM grid g) t WHERE reason IS NOT NULL
"""
