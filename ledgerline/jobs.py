"""Runnable jobs over a folder of input tables.

Each job takes ``(spark, data_dir)``, reads the Parquet input tables of that
folder and returns its result as a DataFrame.  Jobs whose purpose is to
maintain stored tables write them into a fresh table store below the
session's checkpoint folder and return the written table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.operators.merge import upsert
from ledgerline.plans import audits as A
from ledgerline.plans import balances as B
from ledgerline.plans import categorize as C
from ledgerline.plans import feed as FD
from ledgerline.plans import journal as J
from ledgerline.plans import ledger as L
from ledgerline.plans import quality as Q
from ledgerline.plans import reports as RP
from ledgerline.plans import reviews as R
from ledgerline.plans import statements as ST
from ledgerline.plans.refresh import (
    RefreshInputs, StatementInputs, StatementRun, SyncRun, balance_replay, monthly_replay, refresh_inputs,
    seed_labels as _seed_labels,
)
from ledgerline.session import scratch_folder
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Inputs
from ledgerline.streaming.feed_sync import FeedStreamSync

# Balance-history window of the reports.
HISTORY_START = _dt.date(2024, 1, 1)
HISTORY_AS_OF = _dt.date(2024, 12, 31)
# First day of the legacy daily balances.
LEGACY_START = _dt.date(2023, 1, 1)
# Month ends replayed by the monthly refresh.
REPLAY_FIRST = _dt.date(2023, 1, 31)
REPLAY_LAST = _dt.date(2024, 12, 31)
# First day of the balances that those runs store.
REPLAY_START = _dt.date(2023, 1, 1)
# Names dropped by the transaction clean-up, and the name looked up by find_by_name.
CLEAN_DROP_NAMES = ["Interest payment"]
LOOKUP_NAME = "Interest payment"
# Window of transactions_in_window.
WINDOW_START = _dt.date(2024, 6, 1)
WINDOW_END = _dt.date(2024, 6, 30)
# Text in the account ids whose raw transactions are purged.
PURGED_ACCOUNTS = "acct-unknown"
# Reviews pulled before this time made the stored labels that restate_labels corrects.
LABELS_STORED_AT = _dt.datetime(2024, 7, 1, tzinfo=_dt.timezone.utc)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, scratch_folder(spark, label))


# ---- composed inputs (no writes) ------------------------------------------

def feed_raw(x: Inputs) -> DataFrame:
    return FD.feed_transactions(x.txn_records, x.fetch_log)


def accounts(x: Inputs) -> DataFrame:
    return FD.feed_accounts(x.account_snapshots, x.fetch_log)


def raw_all(x: Inputs) -> DataFrame:
    # Ids are enough to know what the feed has; its first deliveries are picked only once.
    manual = FD.manual_transactions(x.manual_entries, FD.feed_ids(x.txn_records, x.fetch_log))
    return L.raw_union(feed_raw(x), manual)


def built_ledger(x: Inputs) -> DataFrame:
    empty = x.spark.createDataFrame([], S.LEDGER)
    return L.build_ledger(empty, raw_all(x), accounts(x))


def reviewed_ledger(x: Inputs) -> DataFrame:
    return L.apply_reviews(built_ledger(x), R.latest_reviews(x.review_cells))


def all_labels(x: Inputs, ledger: DataFrame) -> DataFrame:
    return C.label_order(_seed_labels(x.budget_history), L.confirmed_labels(ledger))


def final_ledger(x: Inputs) -> DataFrame:
    """The reviewed ledger with predicted categories, worked out once however often it is read."""
    ledger = reviewed_ledger(x).checkpoint()
    return L.apply_predictions(ledger, C.predict_categories(ledger, all_labels(x, ledger))).checkpoint()


def parent_snapshots(x: Inputs, sign_credit: bool = False) -> DataFrame:
    return B.parent_balances(FD.feed_balances(x.account_snapshots, x.fetch_log), accounts(x),
                             sign_credit=sign_credit)


# ---- feed -------------------------------------------------------------------

def ingest_feed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold feed records into the raw transactions table (first delivery wins)."""
    run = SyncRun(_store(spark, "feed"), refresh_inputs(Inputs(spark, data_dir)))
    return run.ingest_feed_transactions().select(*FD.RAW_COLUMNS)


def ingest_feed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one attribute row per feed account, tagged with its parent login."""
    run = SyncRun(_store(spark, "accounts"), refresh_inputs(Inputs(spark, data_dir)))
    return run.ingest_feed_accounts()


def ingest_feed_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one balance snapshot per account and fetch day."""
    run = SyncRun(_store(spark, "balances"), refresh_inputs(Inputs(spark, data_dir)))
    return run.ingest_feed_balances()


def ingest_manual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append readable, unseen hand-typed entries to the raw transactions."""
    run = SyncRun(_store(spark, "manual"), refresh_inputs(Inputs(spark, data_dir)))
    run.ingest_feed_transactions()
    raw = run.ingest_manual_transactions()
    return raw.where(F.col("raw_data").isNull() & F.col("create_dt").isNull()).select(*FD.MANUAL_COLUMNS)


def sync_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful fetch: new posted and pending ids, fetched ids, accounts."""
    return FD.run_sync_counts(spark, data_dir)


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful fetch: reported against delivered and distinct ids."""
    return FD.run_fetch_completeness(spark, data_dir)


def fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed fetches per parent login and error code."""
    return FD.run_fetch_failures(spark, data_dir)


def unseen_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted ids fetched from the cut-off on that were not stored before it."""
    return FD.run_unseen_transaction_ids(spark, data_dir)


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location and counterparty fields of each record's JSON payload."""
    return FD.run_payload_fields(spark, data_dir)


def manual_entry_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-entered ISO times as UTC timestamps."""
    return FD.run_manual_entry_times(spark, data_dir)


def manual_entry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable hand-typed entries with the reason."""
    return FD.run_manual_entry_rejects(spark, data_dir)


# ---- ledger and reviews -----------------------------------------------------

def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions held back because their account is not known yet."""
    x = Inputs(spark, data_dir)
    return L.orphan_transactions(raw_all(x), accounts(x))


def build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the ledger from the raw tables, listing held-back rows."""
    x = Inputs(spark, data_dir)
    run = SyncRun(_store(spark, "ledger"), refresh_inputs(x))
    run.ingest()
    return run.extend_ledger()


def import_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review rows upserted by key, the latest pull winning."""
    run = SyncRun(_store(spark, "reviews"), refresh_inputs(Inputs(spark, data_dir)))
    return run.import_reviews()


def apply_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with reviewers' corrections laid over it, rewritten."""
    run = SyncRun(_store(spark, "apply"), refresh_inputs(Inputs(spark, data_dir)))
    run.ingest()
    return run.store.write("ledger", L.apply_reviews(run.extend_ledger(), run.import_reviews()))


def review_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before and after values of ledger rows that reviewers changed."""
    x = Inputs(spark, data_dir)
    before = built_ledger(x)
    return L.review_changes(before, L.apply_reviews(before, R.latest_reviews(x.review_cells)))


def update_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed ledger rows written as labels."""
    x = Inputs(spark, data_dir)
    run = SyncRun(_store(spark, "labels"), refresh_inputs(x))
    return run.update_labels(reviewed_ledger(x))


def seed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting labels from the past budget export, numbered by position."""
    run = SyncRun(_store(spark, "seed"), refresh_inputs(Inputs(spark, data_dir)))
    return run.seed_labels()


def dedup_prefer_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pulled review per transaction, preferring a confirmed one."""
    return R.dedup_prefer_confirmed(Inputs(spark, data_dir).review_cells)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred reviews without rows repeated on parent, name and amount."""
    return R.clean_reviews(R.dedup_prefer_confirmed(Inputs(spark, data_dir).review_cells))


def review_grid_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-grid rows the import cannot use fully, with the reason."""
    x = Inputs(spark, data_dir)
    return R.review_grid_rejects(x.review_cells, built_ledger(x).select("txn_id"))


def exclude_savings_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows outside savings accounts (null account ids kept)."""
    x = Inputs(spark, data_dir)
    blocked = accounts(x).where(F.col("account_subtype") == "savings").select("account_id")
    return L.exclude_accounts(built_ledger(x), blocked)


# ---- categories -------------------------------------------------------------

def predict_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted categories of uncategorised ledger rows, written into the ledger."""
    x = Inputs(spark, data_dir)
    store = _store(spark, "predict")
    ledger = reviewed_ledger(x).checkpoint()
    predictions = C.predict_categories(ledger, all_labels(x, ledger)).checkpoint()
    store.write("ledger", L.apply_predictions(ledger, predictions))
    return predictions


def predict_categories_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate prediction that compares no names far apart."""
    x = Inputs(spark, data_dir)
    ledger = reviewed_ledger(x).checkpoint()
    return C.predict_categories_blocked(ledger, all_labels(x, ledger))


def nearest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest labels of each distinct uncategorised name."""
    x = Inputs(spark, data_dir)
    ledger = reviewed_ledger(x).checkpoint()
    names = C.query_rows(ledger).select(F.col("txn_name").alias("qname"))
    return C.nearest_labels(names, all_labels(x, ledger))


def prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed against predicted categories of confirmed rows, with counts."""
    x = Inputs(spark, data_dir)
    labels = all_labels(x, reviewed_ledger(x)).checkpoint()
    return C.prediction_quality(labels, x.budget_history.count())


def restate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored labels corrected by the rows that are confirmed now; written.

    A label whose transaction is no longer confirmed stays as it was.
    """
    x = Inputs(spark, data_dir)
    built = built_ledger(x).checkpoint()

    def confirmed(cells: DataFrame) -> DataFrame:
        return L.confirmed_labels(L.apply_reviews(built, R.latest_reviews(cells)))

    stored = confirmed(x.review_cells.where(F.col("pulled_at") < F.lit(LABELS_STORED_AT)))
    return _store(spark, "restate").write("labels", upsert(stored, confirmed(x.review_cells), ["txn_id"]))


# ---- whole runs -------------------------------------------------------------

def refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole sync from empty stored tables; returns the final ledger."""
    run = SyncRun(_store(spark, "refresh"), refresh_inputs(Inputs(spark, data_dir)),
                  start=HISTORY_START, as_of=HISTORY_AS_OF)
    return run.run()


def monthly_refresh_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sync replayed month by month; returns the ledger after the last month."""
    return monthly_replay(_store(spark, "replay"), refresh_inputs(Inputs(spark, data_dir)),
                          REPLAY_FIRST, REPLAY_LAST, start=REPLAY_START)


def balance_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance history that monthly runs build up, with the run that stored each day."""
    history = balance_replay(_store(spark, "balances"), refresh_inputs(Inputs(spark, data_dir)), REPLAY_FIRST, REPLAY_LAST, start=REPLAY_START)
    return history.select("account_name_parent", "bal_date", "run_date", "bal_processed")


def reset_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after a refresh and a fresh start of its last year."""
    run = SyncRun(_store(spark, "reset"), refresh_inputs(Inputs(spark, data_dir)), start=HISTORY_START, as_of=HISTORY_AS_OF)
    run.run()
    return run.reset_year(HISTORY_AS_OF.year)


def export_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final ledger rows of included parents per review tab, newest first."""
    x = Inputs(spark, data_dir)
    exported = R.export_reviews(final_ledger(x), x.account_ref)
    store = _store(spark, "export")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store.write("review_export", exported.repartitionByRange(n, "tab", "position")
                .sortWithinPartitions("tab", "position"), partition_by=["tab"])
    return exported


def export_review_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review tabs in the grid's text form, readable back by the import."""
    x = Inputs(spark, data_dir)
    grid = R.export_review_grid(R.export_reviews(final_ledger(x), x.account_ref))
    store = _store(spark, "grid")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store.write("review_grid", grid.repartitionByRange(n, "tab", "row_no")
                .sortWithinPartitions("tab", "row_no"), partition_by=["tab"])
    return grid


# ---- balances ---------------------------------------------------------------

def parent_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current balances summed per parent login and snapshot day."""
    return parent_snapshots(Inputs(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed ledger totals per parent login and day."""
    return B.daily_totals(reviewed_ledger(Inputs(spark, data_dir)))


def _history(spark: SparkSession, data_dir: str, mode: str, sign_credit: bool = False) -> DataFrame:
    x = Inputs(spark, data_dir)
    return B.balance_history(reviewed_ledger(x), parent_snapshots(x, sign_credit),
                             HISTORY_START, HISTORY_AS_OF, mode=mode)


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily opening balances per parent, anchored on the latest snapshot; written."""
    return _store(spark, "history").append("balance_history", _history(spark, data_dir, "anchored"))


def balance_history_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily parent balances as the original tool computed them."""
    return _history(spark, data_dir, "literal")


def balance_history_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchored daily balances with credit-card balances counted as debts."""
    return _history(spark, data_dir, "anchored", sign_credit=True)


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parent's balance on the last day of every month."""
    return B.month_end_balances(_history(spark, data_dir, "anchored"))


# ---- reports over the final ledger -----------------------------------------

def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending count and amount per category and month after prediction."""
    return RP.category_spend(final_ledger(Inputs(spark, data_dir)))


def last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest purchase date and count per store name."""
    return RP.last_purchase(reviewed_ledger(Inputs(spark, data_dir)))


def account_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: count, money out and in, first and last dates."""
    return RP.account_activity_summary(reviewed_ledger(Inputs(spark, data_dir)))


def category_budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per category against the past budget's average."""
    return A.category_budget_variance(category_spend(spark, data_dir), Inputs(spark, data_dir).budget_history)


def export_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final ledger as double-entry postings; also written as text, with the rows left out."""
    ledger = final_ledger(Inputs(spark, data_dir))
    store = _store(spark, "journal")
    store.write("unposted", J.unposted_rows(ledger))
    postings = store.write("postings", J.journal_postings(ledger))
    J.journal_text(postings).write.text(f"{store.root}/journal")
    return postings


# ---- comparisons ----------------------------------------------------------------

def pending_to_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending charges with the posted transactions that name them."""
    x = Inputs(spark, data_dir)
    return A.pending_to_posted(x.txn_records, x.fetch_log)


def stale_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields in which the latest delivery of a transaction differs from the stored one."""
    x = Inputs(spark, data_dir)
    return A.stale_transactions(x.txn_records, x.fetch_log)


def fetch_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per login that no successful fetch has covered."""
    return A.fetch_coverage_gaps(Inputs(spark, data_dir).fetch_log)


def statement_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement rows that also arrived through the feed."""
    x = Inputs(spark, data_dir)
    normalized = ST.normalize_statements(x.linked_statement_lines, x.account_links)
    history = ST.merge_statements(spark.createDataFrame([], S.STATEMENT_HISTORY), normalized)
    return A.statement_feed_overlap(history, x.account_links, feed_raw(x))


def reconcile_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported balances against the transactions between them."""
    x = Inputs(spark, data_dir)
    return A.reconcile_balances(FD.feed_balances(x.account_snapshots, x.fetch_log), accounts(x), reviewed_ledger(x))


def name_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger transaction with its store."""
    x = Inputs(spark, data_dir)
    manual = FD.manual_transactions(x.manual_entries, FD.posted_records(x.txn_records).select(F.col("transaction_id").alias("txn_id")))
    return RP.name_stores(built_ledger(x), FD.merchant_names(x.txn_records, x.fetch_log), manual)


def archive_removed(records: DataFrame, fetches: DataFrame, complete: DataFrame) -> DataFrame:
    """The raw transactions with those archived that the bank no longer delivers; written, with counts per login.

    ``records`` are the deliveries, ``complete`` the ids of fetches that are known to hold all of their window.
    """
    store = _store(records.sparkSession, "archive")
    removed = FD.removed_transactions(records, fetches, complete)
    raw = FD.feed_transactions(records, fetches).drop("archive_dt", "current").join(removed.select("txn_id", "archive_dt"), "txn_id", "left")
    written = store.write("raw_transactions", raw.withColumn("current", F.col("archive_dt").isNull()))
    store.write("archived_by_login", removed.groupBy("parent_name").agg(F.count(F.lit(1)).alias("archived")))
    return written


# ---- raw transactions ---------------------------------------------------------

def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recent raw transactions."""
    return RP.latest_transactions(feed_raw(Inputs(spark, data_dir)))


def find_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions with an exact description."""
    return RP.find_by_name(feed_raw(Inputs(spark, data_dir)), LOOKUP_NAME)


def transactions_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions dated inside the report window."""
    return RP.transactions_in_window(feed_raw(Inputs(spark, data_dir)), WINDOW_START, WINDOW_END)


def purge_account_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions without those of accounts whose id holds the purged text; written."""
    kept = L.without_accounts_like(raw_all(Inputs(spark, data_dir)), PURGED_ACCOUNTS)
    return _store(spark, "purge").write("raw_transactions", kept).select(*L.RAW_CORE)


# ---- quality ------------------------------------------------------------------

def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted records cleaned of listed ids, repeats and listed names."""
    return Q.clean_transactions(Inputs(spark, data_dir).txn_records, [], CLEAN_DROP_NAMES)


def dedup_repeats_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted records with repeated charges collapsed to their first record."""
    return Q.dedup_repeats_keep_first(Inputs(spark, data_dir).txn_records)


def repeat_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted records per repeat-group size on account, name and amount."""
    return Q.record_repeat_histogram(Inputs(spark, data_dir).txn_records)


def profile_txn_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and non-null count of each column of the feed records."""
    return Q.profile_table(Inputs(spark, data_dir).txn_records)


# ---- statements ---------------------------------------------------------------

def _statement_inputs(x: Inputs) -> StatementInputs:
    return StatementInputs(x.statement_lines, x.statement_accounts, x.balance_files)


def normalize_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement CSV lines of five layouts in one schema with statement keys."""
    x = Inputs(spark, data_dir)
    return ST.normalize_statements(x.statement_lines, x.statement_accounts)


def statement_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement lines that normalisation skips, with the reason."""
    x = Inputs(spark, data_dir)
    return ST.statement_line_rejects(x.statement_lines, x.statement_accounts)


def merge_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised statements folded into the written statement history."""
    run = StatementRun(_store(spark, "statements"), _statement_inputs(Inputs(spark, data_dir)))
    return run.merge_statements()


def mark_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement history with reviewers' latest category edits laid over it."""
    x = Inputs(spark, data_dir)
    run = StatementRun(_store(spark, "marked"), _statement_inputs(x))
    return run.store.write("statement_history", ST.mark_reviewed(run.merge_statements(), ST.latest_edits(x.review_edits)))


def export_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement history per owner, newest key first, written per owner."""
    run = StatementRun(_store(spark, "owners"), _statement_inputs(Inputs(spark, data_dir)))
    run.merge_statements()
    return run.export_by_owner()


def export_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money received from the statement history, newest key first."""
    run = StatementRun(_store(spark, "income"), _statement_inputs(Inputs(spark, data_dir)))
    run.merge_statements()
    return run.export_income()


def daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-filled daily balance of every statement account."""
    run = StatementRun(_store(spark, "daily"), _statement_inputs(Inputs(spark, data_dir)),
                       start=LEGACY_START)
    return run.daily_balances()


def balance_reading_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy balance readings that daily balances ignore, with the reason."""
    x = Inputs(spark, data_dir)
    return ST.balance_reading_rejects(x.balance_files, x.statement_accounts)


def _balance_detail(x: Inputs) -> DataFrame:
    readings = ST.signed_readings(x.balance_files, x.statement_accounts)
    return ST.balance_report(ST.daily_balances(readings, x.statement_accounts, LEGACY_START),
                             x.statement_accounts)


def balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily balance detail with each account's balance type, under the report's column names."""
    return ST.balance_sheet(_balance_detail(Inputs(spark, data_dir)))


def balance_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of the four overlapping balance-type groups."""
    return ST.balance_group_totals(_balance_detail(Inputs(spark, data_dir)))


def statement_review_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement history after reviewers' edits, with predicted categories for the rows they left open."""
    x = Inputs(spark, data_dir)
    history = StatementRun(_store(spark, "review"), _statement_inputs(x)).review(x.review_edits)
    return history.select("txn_key", "account", "txn_date", "txn_desc", "txn_amount", "txn_cat", "txn_cond_fmt")


def legacy_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statement-based run from empty tables; returns the statement history."""
    run = StatementRun(_store(spark, "legacy"), _statement_inputs(Inputs(spark, data_dir)),
                       start=LEGACY_START)
    return run.run()


# ---- streaming ----------------------------------------------------------------

def stream_feed_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed feed records and payloads into the raw tables; returns raw transactions."""
    x = Inputs(spark, data_dir)
    root = scratch_folder(spark, "stream")
    sync = FeedStreamSync(spark, TableStore(spark, f"{root}/tables"), lambda: x.fetch_log, f"{root}/progress")
    tables = sync.run_until_caught_up(data_dir, records_glob="txn_records.parquet",
                                      snapshots_glob="account_snapshots.parquet")
    return tables["raw_transactions"]
