"""Downloaded bank statements, legacy balance files and their reports.

Statement lines arrive as raw CSV text per file; line 0 is the header.  Each
account has one of five layouts, which fixes the columns, the one that holds
the description and the sign of the amount.  A statement key
``<yyyy-MM-dd><amount with two decimals><description><account>_<n>`` makes
overlapping downloads collapse while identical same-day purchases in one
file stay apart (``n`` numbers equal lines within a file).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import strict_date
from ledgerline.operators.calendar import day_range
from ledgerline.operators.merge import first_per_key, merge_keep_stored
from ledgerline.operators.ordering import with_positions
from ledgerline.plans.categorize import predict_categories
from ledgerline.schemas import MONEY

# The columns of each statement layout, in the order of its usual header line.
LAYOUTS = {
    "debit_credit": ["Date", "Description", "Debit", "Credit"],
    "original_desc": ["Date", "Description", "Original Description", "Category", "Amount"],
    "extended": ["Date", "Description", "Extended Details", "Category", "Amount"],
    "extended_nocat": ["Date", "Description", "Extended Details", "Amount"],
    "post_date": ["Transaction Date", "Post Date", "Description", "Category", "Amount"],
}
# Layouts whose files show money out as negative.
NEGATIVE_OUT = ["original_desc", "post_date"]
# The history columns that only some layouts have.
LAYOUT_EXTRAS = {
    "debit_credit": [],
    "original_desc": ["addl_desc", "addl_cat"],
    "extended": ["addl_desc", "addl_cat"],
    "extended_nocat": ["addl_desc"],
    "post_date": ["addl_cat", "addl_post_date"],
}
# A field of a CSV line that has a comma put before it: quoted, with doubled quotes inside, or up to the next comma.
CSV_FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'
STATEMENT_DATE = "MM/dd/yyyy"

HISTORY_COLUMNS = ["txn_key", "account", "txn_date", "txn_desc", "txn_amount", "txn_cat",
                   "txn_cond_fmt", "new_flag", "addl_desc", "addl_cat", "addl_post_date"]


def _fields(line):
    """The fields of a CSV line as an array, however many it has; empty ones are null."""
    def plain(field):
        quoted = field.startswith('"') & field.endswith('"') & (F.char_length(field) > 1)
        return (F.when(quoted, F.replace(F.substring(field, F.lit(2), F.char_length(field) - 2), F.lit('""'), F.lit('"')))
                .when(field != "", field))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1)), plain)


def _named(name: str):
    """The field under a column name of the file; null if the file has no such column."""
    return F.get("__fields", F.coalesce(F.array_position("__names", F.lit(name)), F.lit(0)).cast("int") - 1)


def _amount(name: str):
    """Money under a column name: 0 if missing, null if it can't be read; thousands may be set off by commas."""
    text = F.regexp_replace(_named(name), ",", "")
    return F.when(F.trim(F.coalesce(text, F.lit(""))) == "", F.lit(0).cast(MONEY)).otherwise(text.try_cast(MONEY))


def _has(*names: str):
    """Whether the file has any of these columns."""
    return F.arrays_overlap("__names", F.array(*map(F.lit, names)))


def _headers(lines: DataFrame) -> DataFrame:
    """The column names of every file, from its line 0."""
    return (lines.where(F.col("line_no") == 0).groupBy("account", "file_name")
            .agg(F.min("line").alias("__header"))
            .withColumn("__header", F.transform(_fields(F.regexp_replace("__header", r"^\uFEFF|[ \r]+$", "")), F.trim)))


def parsed_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Data lines with their layout and fields (header lines excluded).

    Fields are found by the names in the file's header, in any order.  A file
    without a header, or with one that lacks the layout's date column, is read
    in the layout's usual order.  Adds ``clean`` (the line without trailing
    blanks and carriage return), ``txn_date`` (null when the date field is not
    a ``MM/dd/yyyy`` date) and ``txn_amount`` (null when it can't be read or
    the file has no column for it).
    """
    layouts = accounts.select("account", "layout")
    body = (lines.where(F.col("line_no") > 0).join(layouts, "account", "left")
            .join(_headers(lines), ["account", "file_name"], "left"))
    usual = F.create_map(*[x for name, columns in LAYOUTS.items()
                           for x in (F.lit(name), F.array(*map(F.lit, columns)))])[F.col("layout")]
    date_name = F.when(F.col("layout") == "post_date", "Transaction Date").otherwise("Date")
    rows = (body.withColumn("clean", F.regexp_replace("line", r"[ \r]+$", ""))
            .withColumn("__fields", _fields(F.col("clean")))
            .withColumn("__names", F.when(F.array_contains("__header", date_name), F.col("__header")).otherwise(usual)))
    amount = (F.when(F.col("layout") == "debit_credit", F.when(_has("Debit", "Credit"), _amount("Debit") + _amount("Credit")))
              .when(_has("Amount"), F.when(F.col("layout").isin(*NEGATIVE_OUT), -_amount("Amount")).otherwise(_amount("Amount"))))
    day = F.when(F.col("layout") == "post_date", _named("Transaction Date")).otherwise(_named("Date"))
    return rows.withColumns({"txn_date": strict_date(day, STATEMENT_DATE), "txn_amount": amount.cast(MONEY)})


def normalize_statements(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """One normalised row per readable statement data line, with its statement key."""
    p = parsed_lines(lines, accounts).where("layout is not null and txn_date is not null and txn_amount is not null")
    layout = F.col("layout")
    rows = p.select(
        "account", "file_name", "line_no", "txn_date",
        F.when(layout == "original_desc", _named("Original Description")).otherwise(_named("Description")).alias("txn_desc"),
        "txn_amount",
        F.when(layout == "original_desc", _named("Description"))
        .when(layout.isin("extended", "extended_nocat"), _named("Extended Details")).alias("addl_desc"),
        F.when(layout.isin("original_desc", "extended", "post_date"), _named("Category")).alias("addl_cat"),
        F.when(layout == "post_date", _named("Post Date")).alias("addl_post_date"))
    same_line = Window.partitionBy("account", "file_name", "txn_date", "txn_amount", "txn_desc") \
        .orderBy("line_no")
    rows = rows.withColumn("n", F.row_number().over(same_line))
    key = F.concat(F.date_format("txn_date", "yyyy-MM-dd"), F.col("txn_amount").cast("string"),
                   F.coalesce(F.col("txn_desc"), F.lit("")), F.coalesce(F.col("account"), F.lit("")),
                   F.lit("_"), F.col("n").cast("string"))
    return rows.select(
        "account", "file_name", "line_no", key.alias("txn_key"), "txn_date", "txn_desc",
        "txn_amount", F.lit("No Category").alias("txn_cat"), F.lit("New").alias("txn_cond_fmt"),
        F.lit(True).alias("new_flag"), "addl_desc", "addl_cat", "addl_post_date")


def statement_line_rejects(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Lines after the header that give no normalised row, with the first reason."""
    p = parsed_lines(lines, accounts)
    reason = (F.when(F.col("layout").isNull(), F.lit("no_layout"))
              .when(F.col("clean") == "", F.lit("blank"))
              .when(F.col("txn_date").isNull(), F.lit("no_date"))
              .when(F.col("txn_amount").isNull(), F.lit("no_amount")))
    return (p.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("line_id", "account", "file_name", "line_no", "reason"))


def first_statements(normalized: DataFrame) -> DataFrame:
    """One history row per key: files in ascending name order, lines in order, the first wins."""
    return first_per_key(normalized, ["txn_key"], [F.col("file_name"), F.col("line_no")]).select(*HISTORY_COLUMNS)


def merge_statements(stored: DataFrame, normalized: DataFrame) -> DataFrame:
    """Fold normalised files into the history.

    Stored rows always win, so a re-run or an overlapping download adds nothing.
    """
    return merge_keep_stored(stored.select(*HISTORY_COLUMNS), first_statements(normalized), ["txn_key"])


def mark_reviewed(history: DataFrame, edits: DataFrame) -> DataFrame:
    """Lay reviewers' category edits over the history; changed rows become 'Complete'.

    Only matched rows whose category actually changes are marked; rows
    without an edit keep their category and format.
    """
    e = edits.where(F.col("txn_cat").isNotNull()).select(
        "txn_key", F.col("txn_cat").alias("__new_cat"))
    joined = history.join(e, "txn_key", "left")
    changed = F.col("__new_cat").isNotNull() & ~F.col("__new_cat").eqNullSafe(F.col("txn_cat"))
    return joined.select(*[
        F.coalesce("__new_cat", "txn_cat").alias("txn_cat") if c == "txn_cat"
        else F.when(changed, F.lit("Complete")).otherwise(F.col("txn_cond_fmt")).alias(c)
        if c == "txn_cond_fmt" else F.col(c)
        for c in history.columns])


def latest_edits(edits: DataFrame) -> DataFrame:
    """The latest category that reviewers gave each statement key; edits without a key or a category don't count."""
    given = edits.where((F.col("txn_key") != "") & (F.col("txn_cat") != ""))
    return first_per_key(given, ["txn_key"], [F.col("pulled_at").desc(), F.col("edit_id").desc()]).select("txn_key", "txn_cat")


def export_by_owner(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """History rows per account owner, numbered by key descending, in the sheet's layout."""
    owners = accounts.select("account", F.col("account_type").alias("owner"))
    rows = history.join(owners, "account")
    numbered = with_positions(rows, [F.col("txn_key").desc()], group_by=["owner"])
    return numbered.select(
        "owner", F.col("position").cast("int"), F.col("txn_date").alias("Date"),
        F.col("txn_amount").alias("Amount"), F.col("txn_desc").alias("Description"),
        F.col("account").alias("Account"), F.col("txn_cat").alias("Category"),
        F.col("txn_key").alias("Key"), F.col("txn_cond_fmt").alias("Format"))


def export_income(history: DataFrame) -> DataFrame:
    """Money received (negative amounts), numbered by key descending."""
    income = history.where(F.col("txn_amount") < 0)
    numbered = with_positions(income, [F.col("txn_key").desc()])
    return numbered.select(F.col("position").cast("int"), F.col("txn_date").alias("Date"),
                           F.col("txn_amount").alias("Amount"), F.col("txn_key").alias("Key"))


# ---- legacy balance files ---------------------------------------------------

def _reading_date(text):
    return F.coalesce(strict_date(text, "yyyy-MM-dd"), strict_date(text, "MM/dd/yyyy"))


def _classified_readings(files: DataFrame, accounts: DataFrame) -> DataFrame:
    known = accounts.select("account", "balance_type", F.lit(True).alias("__known"))
    r = files.join(known, "account", "left").withColumn("bal_date", _reading_date(F.col("date")))
    valid = F.col("__known").isNotNull() & F.col("bal_date").isNotNull() & F.col("balance").isNotNull()
    first = Window.partitionBy("account", "bal_date").orderBy(
        F.when(valid, 0).otherwise(1), F.col("row_no"), F.col("row_id"))
    ranked = r.withColumn("__rank", F.when(valid, F.row_number().over(first)))
    reason = (F.when(F.col("__known").isNull(), F.lit("unknown_account"))
              .when(F.col("bal_date").isNull(), F.lit("bad_date"))
              .when(F.col("balance").isNull(), F.lit("null_balance"))
              .when(F.col("__rank") > 1, F.lit("repeat_day")))
    return ranked.withColumn("reason", reason)


def signed_readings(files: DataFrame, accounts: DataFrame) -> DataFrame:
    """Counted readings, one per account and day (lowest row_no), card balances negated."""
    r = _classified_readings(files, accounts).where(F.col("reason").isNull())
    value = F.col("balance").cast(MONEY)
    return r.select("account", "bal_date", F.when(F.col("balance_type") == "CC", -value)
                    .otherwise(value).cast(MONEY).alias("balance"))


def balance_reading_rejects(files: DataFrame, accounts: DataFrame) -> DataFrame:
    """Readings that daily balances ignore, with the first reason."""
    return (_classified_readings(files, accounts).where(F.col("reason").isNotNull())
            .select("row_id", "account", "date", "reason"))


def daily_balances(readings: DataFrame, accounts: DataFrame, start: _dt.date) -> DataFrame:
    """Every statement account's balance on each day from ``start`` to the last reading.

    A day takes the account's own latest reading on or before it, null
    before its first reading; the fill is derived from the stored
    observations and partitioned by account, so values never leak between
    accounts.  Readings before ``start`` still seed the fill.
    """
    end = readings.agg(F.max("bal_date")).first()[0]
    if end is None:
        end = start - _dt.timedelta(days=1)
    spine = (accounts.select("account").distinct()
             .withColumn("bal_date", F.explode(day_range(F.lit(start), F.lit(end)))))
    early = readings.where(F.col("bal_date") < F.lit(start)).groupBy("account").agg(
        F.max_by("balance", "bal_date").alias("__seed"))
    days = spine.join(readings, ["account", "bal_date"], "left").join(early, "account", "left")
    run = Window.partitionBy("account").orderBy("bal_date").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.coalesce(F.last("balance", ignorenulls=True).over(run), F.col("__seed"))
    return days.select("account", "bal_date", filled.cast(MONEY).alias("balance"))


def balance_readings(lines: DataFrame) -> DataFrame:
    """The data rows of balance files, from lines under a header with ``date`` and ``balance``.

    ``position`` numbers a file's rows from 1.  Texts of dates stay as they
    are; empty ones, and balances that are no number, are null.
    """
    rows = lines.withColumn("line", F.regexp_replace("line", r"\r$", ""))
    rows = (rows.where("line_no > 0 and line != ''").join(_headers(rows), ["account", "file_name"])
            .withColumns({"__names": F.col("__header"), "__fields": _fields(F.col("line"))}))
    place = Window.partitionBy("account", "file_name").orderBy("line_no")
    return rows.select("account", F.row_number().over(place).alias("position"), F.nullif(_named("date"), F.lit("")).alias("date"),
                       _named("balance").try_cast(MONEY).alias("balance"))


def balance_report(daily: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balance detail: account, day, balance and balance type."""
    types = accounts.select("account", "balance_type")
    return daily.join(types, "account").select("account", "bal_date", "balance", "balance_type")


def balance_sheet(report: DataFrame) -> DataFrame:
    """The balance detail under the column names of the report that is handed out."""
    return report.select(F.col("account").alias("Account"), F.col("bal_date").alias("Date"), F.col("balance").alias("Balance"), F.col("balance_type").alias("Account Type"))


def reviewed_statements(history: DataFrame, edits: DataFrame) -> DataFrame:
    """The history after its reviewers: their categories, and predictions for all rows they left open.

    Per key the last edit with a category counts, an empty one included.  A
    row that got one other than 'No Category' is complete and a label for
    the rest, which take the vote of the labels with the nearest descriptions.
    """
    last = first_per_key(edits.where("txn_key is not null and txn_cat is not null"), ["txn_key"], [F.col("pulled_at").desc(), F.col("edit_id").desc()])
    given = last.where(F.col("txn_cat") != "No Category").select("txn_key", F.col("txn_cat").alias("__given"))
    rows = history.join(given, "txn_key", "left").checkpoint()
    known = rows.where("__given is not null")
    labels = with_positions(known.select("txn_key", F.col("txn_desc").alias("label_name"), F.col("__given").alias("label_cat")), [F.col("txn_key")], name="label_pos", start=0)
    waiting = rows.where("__given is null").select(F.col("txn_key").alias("txn_id"), F.col("txn_desc").alias("txn_name"), F.lit("").alias("txn_cat"), F.lit(False).alias("txn_cat_flag"))
    voted = predict_categories(waiting, labels).select(F.col("txn_id").alias("txn_key"), F.col("txn_cat").alias("__voted"))
    changed = {"txn_cat": F.coalesce("__given", "__voted", "txn_cat"),
               "txn_cond_fmt": F.when(F.col("__given").isNotNull(), F.lit("Complete")).otherwise(F.col("txn_cond_fmt"))}
    return rows.join(voted, "txn_key", "left").select(*[changed[c].alias(c) if c in changed else c for c in history.columns])


# Balance-type groups of the summary report; a type can count in several.
BALANCE_GROUPS = [
    ("Savings+Checking+CC", "Savings"), ("Savings+Checking+CC", "Checking"),
    ("Savings+Checking+CC", "CC"), ("HSA", "HSA"), ("Retirement", "Retirement"),
    ("Checking+CC", "Checking"), ("Checking+CC", "CC"),
]


def balance_group_totals(report: DataFrame) -> DataFrame:
    """Daily totals of the overlapping balance-type groups, in one aggregate."""
    spark = report.sparkSession
    groups = spark.createDataFrame(BALANCE_GROUPS, "group string, balance_type string")
    joined = report.join(F.broadcast(groups), "balance_type")
    return (joined.groupBy("group", "bal_date")
            .agg(F.coalesce(F.sum("balance"), F.lit(0)).cast(MONEY).alias("total")))


# ---- the same results in DuckDB SQL ---------------------------------------------
# Naive statements of the rules above, over the input tables registered as
# views under their own names; the tests compare the jobs with them.

BALANCE_READING_REJECTS_SQL = r"""WITH rd AS (
  SELECT b.*, s.balance_type, s.account AS known,
         coalesce(try_strptime(b.date, '%Y-%m-%d'), try_strptime(b.date, '%m/%d/%Y'))::DATE AS bal_date
  FROM balance_files b LEFT JOIN statement_accounts s ON b.account = s.account),
cls AS (
  SELECT rd.*, CASE
    WHEN known IS NULL THEN 'unknown_account'
    WHEN bal_date IS NULL THEN 'bad_date'
    WHEN balance IS NULL THEN 'null_balance'
    WHEN EXISTS (SELECT 1 FROM rd r2 WHERE r2.known IS NOT NULL AND r2.bal_date IS NOT NULL AND r2.balance IS NOT NULL
                 AND r2.account = rd.account AND r2.bal_date = rd.bal_date
                 AND (r2.row_no < rd.row_no OR (r2.row_no = rd.row_no AND r2.row_id < rd.row_id))) THEN 'repeat_day'
  END AS reason FROM rd),
obs AS (SELECT account, bal_date, CAST(CASE WHEN balance_type = 'CC' THEN -balance ELSE balance END AS DECIMAL(18,2)) AS balance
        FROM cls WHERE reason IS NULL),
days AS (SELECT s.account, CAST(d AS DATE) AS bal_date FROM statement_accounts s,
         generate_series(DATE '2023-01-01', (SELECT max(bal_date) FROM obs), INTERVAL 1 DAY) g(d)),
daily AS (SELECT days.account, days.bal_date,
  (SELECT o.balance FROM obs o WHERE o.account = days.account AND o.bal_date <= days.bal_date
   ORDER BY o.bal_date DESC LIMIT 1) AS balance FROM days)
SELECT row_id, account, date, reason FROM cls WHERE reason IS NOT NULL
"""

DAILY_BALANCES_SQL = r"""WITH rd AS (
  SELECT b.*, s.balance_type, s.account AS known,
         coalesce(try_strptime(b.date, '%Y-%m-%d'), try_strptime(b.date, '%m/%d/%Y'))::DATE AS bal_date
  FROM balance_files b LEFT JOIN statement_accounts s ON b.account = s.account),
cls AS (
  SELECT rd.*, CASE
    WHEN known IS NULL THEN 'unknown_account'
    WHEN bal_date IS NULL THEN 'bad_date'
    WHEN balance IS NULL THEN 'null_balance'
    WHEN EXISTS (SELECT 1 FROM rd r2 WHERE r2.known IS NOT NULL AND r2.bal_date IS NOT NULL AND r2.balance IS NOT NULL
                 AND r2.account = rd.account AND r2.bal_date = rd.bal_date
                 AND (r2.row_no < rd.row_no OR (r2.row_no = rd.row_no AND r2.row_id < rd.row_id))) THEN 'repeat_day'
  END AS reason FROM rd),
obs AS (SELECT account, bal_date, CAST(CASE WHEN balance_type = 'CC' THEN -balance ELSE balance END AS DECIMAL(18,2)) AS balance
        FROM cls WHERE reason IS NULL),
days AS (SELECT s.account, CAST(d AS DATE) AS bal_date FROM statement_accounts s,
         generate_series(DATE '2023-01-01', (SELECT max(bal_date) FROM obs), INTERVAL 1 DAY) g(d)),
daily AS (SELECT days.account, days.bal_date,
  (SELECT o.balance FROM obs o WHERE o.account = days.account AND o.bal_date <= days.bal_date
   ORDER BY o.bal_date DESC LIMIT 1) AS balance FROM days)
SELECT * FROM daily
"""

BALANCE_REPORT_SQL = r"""WITH rd AS (
  SELECT b.*, s.balance_type, s.account AS known,
         coalesce(try_strptime(b.date, '%Y-%m-%d'), try_strptime(b.date, '%m/%d/%Y'))::DATE AS bal_date
  FROM balance_files b LEFT JOIN statement_accounts s ON b.account = s.account),
cls AS (
  SELECT rd.*, CASE
    WHEN known IS NULL THEN 'unknown_account'
    WHEN bal_date IS NULL THEN 'bad_date'
    WHEN balance IS NULL THEN 'null_balance'
    WHEN EXISTS (SELECT 1 FROM rd r2 WHERE r2.known IS NOT NULL AND r2.bal_date IS NOT NULL AND r2.balance IS NOT NULL
                 AND r2.account = rd.account AND r2.bal_date = rd.bal_date
                 AND (r2.row_no < rd.row_no OR (r2.row_no = rd.row_no AND r2.row_id < rd.row_id))) THEN 'repeat_day'
  END AS reason FROM rd),
obs AS (SELECT account, bal_date, CAST(CASE WHEN balance_type = 'CC' THEN -balance ELSE balance END AS DECIMAL(18,2)) AS balance
        FROM cls WHERE reason IS NULL),
days AS (SELECT s.account, CAST(d AS DATE) AS bal_date FROM statement_accounts s,
         generate_series(DATE '2023-01-01', (SELECT max(bal_date) FROM obs), INTERVAL 1 DAY) g(d)),
daily AS (SELECT days.account, days.bal_date,
  (SELECT o.balance FROM obs o WHERE o.account = days.account AND o.bal_date <= days.bal_date
   ORDER BY o.bal_date DESC LIMIT 1) AS balance FROM days)
SELECT d.account, d.bal_date, d.balance, s.balance_type FROM daily d JOIN statement_accounts s ON d.account = s.account
"""

BALANCE_GROUP_TOTALS_SQL = r"""WITH rd AS (
  SELECT b.*, s.balance_type, s.account AS known,
         coalesce(try_strptime(b.date, '%Y-%m-%d'), try_strptime(b.date, '%m/%d/%Y'))::DATE AS bal_date
  FROM balance_files b LEFT JOIN statement_accounts s ON b.account = s.account),
cls AS (
  SELECT rd.*, CASE
    WHEN known IS NULL THEN 'unknown_account'
    WHEN bal_date IS NULL THEN 'bad_date'
    WHEN balance IS NULL THEN 'null_balance'
    WHEN EXISTS (SELECT 1 FROM rd r2 WHERE r2.known IS NOT NULL AND r2.bal_date IS NOT NULL AND r2.balance IS NOT NULL
                 AND r2.account = rd.account AND r2.bal_date = rd.bal_date
                 AND (r2.row_no < rd.row_no OR (r2.row_no = rd.row_no AND r2.row_id < rd.row_id))) THEN 'repeat_day'
  END AS reason FROM rd),
obs AS (SELECT account, bal_date, CAST(CASE WHEN balance_type = 'CC' THEN -balance ELSE balance END AS DECIMAL(18,2)) AS balance
        FROM cls WHERE reason IS NULL),
days AS (SELECT s.account, CAST(d AS DATE) AS bal_date FROM statement_accounts s,
         generate_series(DATE '2023-01-01', (SELECT max(bal_date) FROM obs), INTERVAL 1 DAY) g(d)),
daily AS (SELECT days.account, days.bal_date,
  (SELECT o.balance FROM obs o WHERE o.account = days.account AND o.bal_date <= days.bal_date
   ORDER BY o.bal_date DESC LIMIT 1) AS balance FROM days),
rep AS (SELECT d.account, d.bal_date, d.balance, s.balance_type FROM daily d JOIN statement_accounts s ON d.account = s.account),
grp AS (SELECT * FROM (VALUES ('Savings+Checking+CC', 'Savings'), ('Savings+Checking+CC', 'Checking'),
        ('Savings+Checking+CC', 'CC'), ('HSA', 'HSA'), ('Retirement', 'Retirement'), ('Checking+CC', 'Checking'),
        ('Checking+CC', 'CC')) v("group", balance_type))
SELECT g."group", r.bal_date, CAST(coalesce(sum(r.balance), 0) AS DECIMAL(18,2)) AS total
FROM rep r JOIN grp g ON r.balance_type = g.balance_type GROUP BY 1, 2
"""
