"""Bank-feed ingestion and the feed's operational reports.

A fetch re-sends its whole date window, so one transaction arrives in many
fetches.  The raw tables keep the first delivery: fetch order is
``(fetched_at, fetch_id)``; inside the winning fetch the record delivered
last (largest ``rec_id``) wins, since a later page overrides an earlier one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import parse_iso_utc, payload_field, plain_decimal, strict_date, utc_date
from ledgerline.operators.merge import first_per_key
from ledgerline.schemas import MONEY
from ledgerline.sources.tables import read_input
from ledgerline.plans.ledger import INPUT_CTES_SQL



def record_order():
    """Delivery order of records: earliest fetch first, then the latest record in it."""
    return [F.col("fetched_at").asc(), F.col("fetch_id").asc(), F.col("rec_id").desc()]


def snapshot_order():
    """Delivery order of account payloads: earliest fetch, then snapshot id."""
    return [F.col("fetched_at").asc(), F.col("fetch_id").asc(), F.col("snap_id").asc()]

RAW_COLUMNS = ["txn_id", "account_id", "txn_date", "txn_name", "merchant_name", "txn_amount",
               "feed_cat", "feed_cat_detail", "create_dt", "raw_data", "archive_dt", "current"]


def _fetch_times(fetches: DataFrame) -> DataFrame:
    return fetches.select("fetch_id", "fetched_at", "parent_name")


def posted_records(records: DataFrame) -> DataFrame:
    """Feed records of posted (not pending) transactions."""
    return records.where(~F.col("pending"))


def record_to_raw(records_with_fetch: DataFrame) -> DataFrame:
    """Shape delivered records (joined to their fetch) as raw-transaction rows.

    The ordering columns ``fetched_at``, ``fetch_id`` and ``rec_id`` are kept
    so that callers can still pick winners.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in [
        "transaction_id", "account_id", "date", "authorized_date", "name", "merchant_name",
        "amount", "iso_currency_code", "pending", "pending_transaction_id", "category",
        "personal_finance_category", "payment_channel"]],
        F.try_parse_json(F.col("extra")).alias("extra")))
    return records_with_fetch.select(
        F.col("transaction_id").alias("txn_id"), "account_id", F.col("date").alias("txn_date"),
        F.col("name").alias("txn_name"), "merchant_name",
        F.col("amount").cast(MONEY).alias("txn_amount"),
        F.col("personal_finance_category.primary").alias("feed_cat"),
        F.col("personal_finance_category.detailed").alias("feed_cat_detail"),
        utc_date("fetched_at").alias("create_dt"),
        payload.alias("raw_data"),
        F.lit(None).cast("date").alias("archive_dt"),
        F.lit(True).alias("current"),
        "fetched_at", "fetch_id", "rec_id",
    )


def feed_transactions(records: DataFrame, fetches: DataFrame, keep_order: bool = False) -> DataFrame:
    """One raw-transaction row per posted id, from its first delivery.

    Picking sorts what it is given, and records are wide.  So winners are
    picked by id and delivery order alone, and whole records only pass by
    them.  Only winners are shaped (their payload serialised), once per
    transaction.
    """
    joined = posted_records(records).join(_fetch_times(fetches).drop("parent_name"), "fetch_id")
    delivery = ["transaction_id", "fetched_at", "fetch_id", "rec_id"]
    first = first_per_key(joined.select(*delivery), ["transaction_id"], record_order()).select(*[F.col(c).alias(f"__{c}") for c in delivery])
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in delivery]
    delivered = joined.join(first.hint("shuffle_hash"), same, "left_semi")
    # A record that was stored twice is still there twice.
    winners = first_per_key(delivered, ["transaction_id"], record_order())
    best = record_to_raw(winners)
    return best if keep_order else best.select(*RAW_COLUMNS)


def feed_ids(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """The ids (``txn_id``) that ``feed_transactions`` has a row for; an id may repeat."""
    return (posted_records(records).join(fetches.select("fetch_id"), "fetch_id", "left_semi")
            .select(F.col("transaction_id").alias("txn_id")))


def snapshots_with_fetch(snapshots: DataFrame, fetches: DataFrame) -> DataFrame:
    return snapshots.join(_fetch_times(fetches), "fetch_id")


def snapshot_to_account(joined: DataFrame) -> DataFrame:
    return joined.select(
        "account_id", F.col("name").alias("account_name"),
        F.col("parent_name").alias("account_name_parent"),
        F.col("official_name").alias("account_name_ofcl"),
        F.col("type").alias("account_type"), F.col("subtype").alias("account_subtype"),
        F.col("mask").alias("account_number"),
        "fetched_at", "fetch_id", "snap_id",
    )


ACCOUNT_COLUMNS = ["account_id", "account_name", "account_name_parent", "account_name_ofcl",
                   "account_type", "account_subtype", "account_number"]


def feed_accounts(snapshots: DataFrame, fetches: DataFrame, keep_order: bool = False) -> DataFrame:
    """One attribute row per account from its earliest delivery; renames never replace it."""
    rows = snapshot_to_account(snapshots_with_fetch(snapshots, fetches))
    best = first_per_key(rows, ["account_id"], snapshot_order())
    return best if keep_order else best.select(*ACCOUNT_COLUMNS)


def snapshot_to_balance(joined: DataFrame) -> DataFrame:
    payload = F.to_json(F.struct("account_id", "name", "official_name", "type", "subtype",
                                 "mask", "balances"))
    return joined.where(F.col("balances").isNotNull()).select(
        "account_id", utc_date("fetched_at").alias("bal_date"), F.col("name").alias("account_name"),
        F.col("balances.current").cast(MONEY).alias("bal_current"),
        F.col("balances.available").cast(MONEY).alias("bal_available"),
        F.col("balances.limit").cast(MONEY).alias("bal_limit"),
        F.col("balances.iso_currency_code").alias("bal_currency_code"),
        payload.alias("raw_data"),
        "fetched_at", "fetch_id", "snap_id",
    )


BALANCE_COLUMNS = ["account_id", "bal_date", "account_name", "bal_current", "bal_available",
                   "bal_limit", "bal_currency_code", "raw_data"]


def feed_balances(snapshots: DataFrame, fetches: DataFrame, keep_order: bool = False) -> DataFrame:
    """One balance snapshot per account and UTC fetch day, the first delivery winning."""
    joined = (snapshots_with_fetch(snapshots, fetches).where(F.col("balances").isNotNull())
              .withColumn("__day", utc_date("fetched_at")))
    winners = first_per_key(joined, ["account_id", "__day"], snapshot_order()).drop("__day")
    best = snapshot_to_balance(winners)
    return best if keep_order else best.select(*BALANCE_COLUMNS)


# ---- hand-typed entries ----------------------------------------------------

MANUAL_COLUMNS = ["txn_id", "account_id", "txn_date", "txn_name", "merchant_name", "txn_amount",
                  "note", "entered_at", "archive_dt", "current"]


def manual_reject_reason(entries: DataFrame):
    """The first reason an entry cannot be read, or null when it reads."""
    amount = F.trim(F.col("txn_amount"))
    return (F.when(F.col("txn_id").isNull() | (F.col("txn_id") == ""), F.lit("empty_id"))
            .when(~F.coalesce(F.col("txn_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit(False))
                  | strict_date("txn_date", "yyyy-MM-dd").isNull(), F.lit("bad_date"))
            .when(~F.coalesce(amount.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?$"), F.lit(False))
                  | plain_decimal(amount).isNull(), F.lit("bad_amount")))


def manual_entry_rejects(entries: DataFrame) -> DataFrame:
    """Quarantine report: unreadable hand-typed entries with their first failure."""
    return (entries.withColumn("reason", manual_reject_reason(entries))
            .where(F.col("reason").isNotNull()).select("entry_id", "txn_id", "reason"))


def manual_transactions(entries: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Typed hand-typed entries not already in the feed, one per id (lowest entry_id)."""
    readable = entries.where(manual_reject_reason(entries).isNull())
    typed = readable.select(
        "entry_id", "txn_id", "account_id", strict_date("txn_date", "yyyy-MM-dd").alias("txn_date"),
        "txn_name", "merchant_name", plain_decimal(F.trim(F.col("txn_amount"))).alias("txn_amount"),
        "note", "entered_at",
        F.lit(None).cast("date").alias("archive_dt"), F.lit(True).alias("current"))
    # Entries are few beside all known ids: those are looked up one by one, and only the ids found are sorted.
    known = known_ids.select("txn_id").join(typed.select("txn_id").hint("shuffle_hash"), "txn_id", "left_semi")
    unseen = typed.join(known, "txn_id", "left_anti")
    return first_per_key(unseen, ["txn_id"], [F.col("entry_id")]).select(*MANUAL_COLUMNS)


def manual_entry_times(entries: DataFrame) -> DataFrame:
    """Entry times as UTC instants, fractional seconds before the 'Z' dropped."""
    return entries.select("entry_id", parse_iso_utc("entered_at").alias("entered_ts"))


def merchant_names(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """The latest merchant name that is more than white space, per posted transaction."""
    named = posted_records(records).where(F.col("merchant_name").rlike(r"(?U)\S")).join(_fetch_times(fetches), "fetch_id")
    return (named.groupBy(F.col("transaction_id").alias("txn_id"))
            .agg(F.max_by("merchant_name", F.struct("fetched_at", "fetch_id", "rec_id")).alias("merchant_name")))


def removed_transactions(records: DataFrame, fetches: DataFrame, complete: DataFrame) -> DataFrame:
    """Transactions that a complete fetch no longer delivered, though it covers their date.

    Only fetches of the same login after the last delivery count; that one may
    be pending.  Returns ``txn_id``, ``parent_name`` and ``archive_dt``, the
    UTC date of the first fetch without it.  For each login and day, last
    deliveries and fetches are put in one order, and each delivery looks at
    the next complete fetch, so none is compared with all fetches.
    """
    times = ["fetched_at", "fetch_id"]
    delivered = records.join(_fetch_times(fetches), "fetch_id").select(
        F.col("transaction_id").alias("txn_id"), "parent_name", F.col("date").alias("day"), *times, "rec_id")
    last = first_per_key(delivered, ["txn_id"], [F.col(c).desc() for c in (*times, "rec_id")]).drop("rec_id").checkpoint()
    covered = (fetches.join(complete.select("fetch_id"), "fetch_id", "left_semi").where("window_start <= window_end")
               .select("parent_name", F.explode(F.sequence("window_start", "window_end")).alias("day"), *times, F.col("fetched_at").alias("missed_at")))
    states = last.select("parent_name", "day", *times).distinct()
    # A delivery stands after the fetch that made it.
    later = Window.partitionBy("parent_name", "day").orderBy(*times, F.col("missed_at").isNull()).rowsBetween(1, Window.unboundedFollowing)
    missed = (states.unionByName(covered, allowMissingColumns=True).withColumn("next", F.min("missed_at").over(later))
              .where("missed_at is null and next is not null").select("parent_name", "day", *times, utc_date("next").alias("archive_dt")))
    return last.join(missed, ["parent_name", "day", *times]).select("txn_id", "parent_name", "archive_dt")


# ---- operational reports ---------------------------------------------------

def fetch_completeness(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per successful fetch: reported count against delivered and distinct ids."""
    per_fetch = (records.groupBy("fetch_id")
                 .agg(F.count(F.lit(1)).alias("delivered"),
                      F.count_distinct("transaction_id").alias("distinct_ids")))
    ok = fetches.where(F.col("status") == "ok").select(
        "fetch_id", "parent_name", F.col("total_transactions").alias("reported"))
    out = ok.join(per_fetch, "fetch_id", "left").na.fill(0, ["delivered", "distinct_ids"])
    return out.select(
        "fetch_id", "parent_name", "reported", "delivered", "distinct_ids",
        (F.col("delivered") - F.col("distinct_ids")).alias("repeated"),
        F.coalesce(F.col("reported") == F.col("distinct_ids"), F.lit(False)).alias("complete"))


def sync_counts(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per successful fetch: new posted and pending ids, posted ids fetched, accounts."""
    timed = records.select("fetch_id", "transaction_id", "account_id", "pending") \
        .join(fetches.select("fetch_id", "fetched_at"), "fetch_id")
    per_id_fetch = (timed.groupBy("transaction_id", "fetch_id", "fetched_at")
                    .agg(F.max(~F.col("pending")).alias("posted"), F.max("pending").alias("pend")))
    first = (per_id_fetch.groupBy("transaction_id")
             .agg(F.min(F.struct("fetched_at", "fetch_id")).alias("first")))
    flagged = per_id_fetch.join(first, "transaction_id").withColumn(
        "is_new", F.col("fetch_id") == F.col("first.fetch_id"))
    counts = flagged.groupBy("fetch_id").agg(
        F.count_if(F.col("is_new") & F.col("posted")).alias("new_posted"),
        F.count_if(F.col("is_new") & F.col("pend")).alias("new_pending"),
        F.count_if(F.col("posted")).alias("total_fetched"))
    accounts = (records.select("fetch_id", "account_id").where(F.col("account_id").isNotNull())
                .distinct().groupBy("fetch_id").agg(F.count(F.lit(1)).alias("accounts")))
    ok = fetches.where(F.col("status") == "ok").select("fetch_id", "parent_name", "fetched_at")
    out = ok.join(counts, "fetch_id", "left").join(accounts, "fetch_id", "left") \
        .na.fill(0, ["new_posted", "new_pending", "total_fetched", "accounts"])
    return out.select("fetch_id", "parent_name", "fetched_at",
                      *[F.col(c).cast("bigint") for c in
                        ["new_posted", "new_pending", "total_fetched", "accounts"]])


def fetch_failures(fetches: DataFrame) -> DataFrame:
    """Failed fetches per parent login and error code, with the last good fetch."""
    failed = (fetches.where(F.col("status") == "error").groupBy("parent_name", "error_code")
              .agg(F.count(F.lit(1)).alias("failures"),
                   F.min("fetched_at").alias("first_failed_at"),
                   F.max("fetched_at").alias("last_failed_at")))
    last_ok = (fetches.where(F.col("status") == "ok").groupBy("parent_name")
               .agg(F.max("fetched_at").alias("last_ok_at")))
    return failed.join(last_ok, "parent_name", "left").select(
        "parent_name", "error_code", "failures", "first_failed_at", "last_failed_at", "last_ok_at")


def unseen_transaction_ids(records: DataFrame, fetches: DataFrame, cutoff) -> DataFrame:
    """Posted ids fetched at or after ``cutoff`` that no earlier fetch delivered."""
    timed = records.select("fetch_id", "transaction_id", "pending") \
        .join(fetches.select("fetch_id", "fetched_at"), "fetch_id")
    stored = timed.where(F.col("fetched_at") < F.lit(cutoff)).select("transaction_id")
    fetched = timed.where((F.col("fetched_at") >= F.lit(cutoff)) & ~F.col("pending")) \
        .select("transaction_id").distinct()
    return fetched.join(stored, "transaction_id", "left_anti")


def payload_fields(records: DataFrame) -> DataFrame:
    """Location and first counterparty fields read from each record's JSON payload."""
    return records.select(
        "rec_id",
        payload_field("extra", "$.location.city").alias("city"),
        payload_field("extra", "$.location.region").alias("region"),
        payload_field("extra", "$.location.postal_code").alias("postal_code"),
        payload_field("extra", "$.counterparties[0].name").alias("counterparty"))


# ---- entry points over a data folder --------------------------------------

def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, n) for n in names]


def run_feed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    records, fetches = _inputs(spark, data_dir, "txn_records", "fetch_log")
    return feed_transactions(records, fetches)


def run_feed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps, fetches = _inputs(spark, data_dir, "account_snapshots", "fetch_log")
    return feed_accounts(snaps, fetches)


def run_feed_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps, fetches = _inputs(spark, data_dir, "account_snapshots", "fetch_log")
    return feed_balances(snaps, fetches)


def run_fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_completeness(*_inputs(spark, data_dir, "txn_records", "fetch_log"))


def run_sync_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync_counts(*_inputs(spark, data_dir, "txn_records", "fetch_log"))


def run_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_failures(read_input(spark, data_dir, "fetch_log"))


# Cut-off of the unseen-ids report: the first half of 2024 counts as stored.
UNSEEN_CUTOFF = _dt.datetime(2024, 7, 1, tzinfo=_dt.timezone.utc)


def run_unseen_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    records, fetches = _inputs(spark, data_dir, "txn_records", "fetch_log")
    return unseen_transaction_ids(records, fetches, UNSEEN_CUTOFF)


def run_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_fields(read_input(spark, data_dir, "txn_records"))


def run_manual_entry_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return manual_entry_times(read_input(spark, data_dir, "manual_entries"))


def run_manual_entry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return manual_entry_rejects(read_input(spark, data_dir, "manual_entries"))


# ---- the same results in DuckDB SQL ---------------------------------------------
# Naive statements of the rules above, over the input tables registered as
# views under their own names; the tests compare the jobs with them.

INGEST_FEED_ACCOUNTS_SQL = INPUT_CTES_SQL + r"""
SELECT * FROM acc
"""

INGEST_MANUAL_TRANSACTIONS_SQL = INPUT_CTES_SQL + r"""
SELECT * FROM man
"""

MANUAL_ENTRY_REJECTS_SQL = r"""SELECT entry_id, txn_id, reason FROM (
  SELECT entry_id, txn_id,
    CASE WHEN txn_id IS NULL OR txn_id = '' THEN 'empty_id'
         WHEN txn_date IS NULL OR NOT regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              OR try_cast(txn_date AS DATE) IS NULL THEN 'bad_date'
         WHEN txn_amount IS NULL OR NOT regexp_full_match(trim(txn_amount), '[+-]?[0-9]+(\.[0-9]*)?') THEN 'bad_amount'
    END AS reason
  FROM manual_entries) t WHERE reason IS NOT NULL
"""

MANUAL_ENTRY_TIMES_SQL = r"""SELECT entry_id, try_strptime(regexp_replace(entered_at, '\.[0-9]*Z$', 'Z'), '%Y-%m-%dT%H:%M:%SZ') AS entered_ts
FROM manual_entries
"""

FETCH_COMPLETENESS_SQL = r"""SELECT f.fetch_id, f.parent_name, f.total_transactions AS reported,
       count(r.rec_id) AS delivered, count(DISTINCT r.transaction_id) AS distinct_ids,
       count(r.rec_id) - count(DISTINCT r.transaction_id) AS repeated,
       coalesce(f.total_transactions = count(DISTINCT r.transaction_id), FALSE) AS complete
FROM fetch_log f LEFT JOIN txn_records r ON r.fetch_id = f.fetch_id
WHERE f.status = 'ok' GROUP BY f.fetch_id, f.parent_name, f.total_transactions
"""

FETCH_FAILURES_SQL = r"""SELECT e.parent_name, e.error_code, count(*) AS failures, min(e.fetched_at) AS first_failed_at,
       max(e.fetched_at) AS last_failed_at,
       (SELECT max(o.fetched_at) FROM fetch_log o WHERE o.status = 'ok' AND o.parent_name = e.parent_name) AS last_ok_at
FROM fetch_log e WHERE e.status = 'error' GROUP BY e.parent_name, e.error_code
"""

SYNC_COUNTS_SQL = r"""WITH firsts AS (
  SELECT transaction_id, fetch_id AS first_fetch FROM (
    SELECT r.transaction_id, f.fetch_id,
           row_number() OVER (PARTITION BY r.transaction_id ORDER BY f.fetched_at, f.fetch_id) AS rn
    FROM txn_records r JOIN fetch_log f ON r.fetch_id = f.fetch_id) t WHERE rn = 1)
SELECT f.fetch_id, f.parent_name, f.fetched_at,
  count(DISTINCT CASE WHEN NOT r.pending AND fi.first_fetch = f.fetch_id THEN r.transaction_id END) AS new_posted,
  count(DISTINCT CASE WHEN r.pending AND fi.first_fetch = f.fetch_id THEN r.transaction_id END) AS new_pending,
  count(DISTINCT CASE WHEN NOT r.pending THEN r.transaction_id END) AS total_fetched,
  count(DISTINCT r.account_id) AS accounts
FROM fetch_log f LEFT JOIN txn_records r ON r.fetch_id = f.fetch_id
LEFT JOIN firsts fi ON fi.transaction_id = r.transaction_id
WHERE f.status = 'ok' GROUP BY f.fetch_id, f.parent_name, f.fetched_at
"""

UNSEEN_TRANSACTION_IDS_SQL = r"""SELECT DISTINCT r.transaction_id FROM txn_records r JOIN fetch_log f ON r.fetch_id = f.fetch_id
WHERE f.fetched_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND NOT r.pending
  AND r.transaction_id NOT IN (
    SELECT r2.transaction_id FROM txn_records r2 JOIN fetch_log f2 ON r2.fetch_id = f2.fetch_id
    WHERE f2.fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
"""

PAYLOAD_FIELDS_SQL = r"""SELECT rec_id,
  CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.location.city') END AS city,
  CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.location.region') END AS region,
  CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.location.postal_code') END AS postal_code,
  CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.counterparties[0].name') END AS counterparty
FROM txn_records
"""
