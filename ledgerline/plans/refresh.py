"""Whole sync runs over a table store: the daily refresh and the statement run.

Every stage reads what it needs from the store and adds the rows that are
new.  Only tables whose stored rows can change are written whole.  Reading written tables
back cuts lineage, so each stage plans from Parquet rather than from the
raw inputs, and a lost executor only recomputes the current stage.  Stored
rows win every merge, so running a refresh again on the same input changes
nothing.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.operators.merge import first_per_key, unseen_rows, upsert
from ledgerline.operators.ordering import with_positions
from ledgerline.plans import balances as B
from ledgerline.plans import categorize as C
from ledgerline.plans import feed as FD
from ledgerline.plans import ledger as L
from ledgerline.plans import reviews as R
from ledgerline.plans import statements as ST
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import read_folder_lines, read_table_dir

STORED_SCHEMAS = {
    "raw_transactions": S.StructType(S.RAW_TRANSACTIONS.fields + [
        S.StructField("note", S.StringType()), S.StructField("entered_at", S.StringType())]),
    "accounts": S.ACCOUNTS,
    "raw_balances": S.RAW_BALANCES,
    "ledger": S.LEDGER,
    "reviews": S.REVIEWS,
    "labels": S.LABELS,
    "seed_labels": S.LABELS,
    "balance_history": S.BALANCE_HISTORY,
    "statement_history": S.STATEMENT_HISTORY,
    "balance_readings": S.BALANCE_READINGS,
}

# The time of the last review pull that a run has applied.
REVIEWS_THROUGH = S.StructType([S.StructField("pulled_at", S.TimestampType())])


@dataclass
class RefreshInputs:
    """The input frames of one refresh (possibly a time-limited view)."""
    records: DataFrame
    fetches: DataFrame
    snapshots: DataFrame
    entries: DataFrame
    cells: DataFrame
    budget: DataFrame
    account_ref: DataFrame


def seed_labels(budget: DataFrame) -> DataFrame:
    """Starting labels from the past budget: id = zero-based position by row_id."""
    numbered = with_positions(budget, [F.col("row_id")], name="__pos", start=0)
    return numbered.select(F.col("__pos").cast("string").alias("txn_id"),
                           F.col("txn_desc").alias("txn_name"), "txn_cat")


def add_unseen(store: TableStore, name: str, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Add the rows whose key a stored table lacks; returns the whole table."""
    return store.append(name, unseen_rows(store.read(name, STORED_SCHEMAS[name]), incoming, keys))


class SyncRun:
    """The stages of one refresh against a store of tables."""

    def __init__(self, store: TableStore, inputs: RefreshInputs,
                 start: _dt.date = _dt.date(2024, 1, 1), as_of: _dt.date = _dt.date(2024, 12, 31),
                 restate: bool = False):
        self.store = store
        self.x = inputs
        self.start = start
        self.as_of = as_of
        self.restate = restate

    def _read(self, name: str) -> DataFrame:
        return self.store.read(name, STORED_SCHEMAS.get(name))

    def _add_unseen(self, name: str, incoming: DataFrame, keys: list[str]) -> DataFrame:
        """Add the rows whose key the table lacks; returns the whole table."""
        return add_unseen(self.store, name, incoming, keys)

    # -- ingestion --------------------------------------------------------------
    def ingest_feed_transactions(self) -> DataFrame:
        incoming = FD.feed_transactions(self.x.records, self.x.fetches).withColumns(
            {"note": F.lit(None).cast("string"), "entered_at": F.lit(None).cast("string")})
        return self._add_unseen("raw_transactions", incoming, ["txn_id"])

    def ingest_feed_accounts(self) -> DataFrame:
        return self._add_unseen("accounts", FD.feed_accounts(self.x.snapshots, self.x.fetches), ["account_id"])

    def ingest_feed_balances(self) -> DataFrame:
        return self._add_unseen("raw_balances", FD.feed_balances(self.x.snapshots, self.x.fetches), ["account_id", "bal_date"])

    def add_accounts(self, accounts: DataFrame) -> DataFrame:
        """Add hand-kept accounts that are not stored yet, so that their transactions can enter the ledger.

        ``accounts`` has any of the columns of the accounts table; rows
        without an id are left out, and of repeated ids the first by name stays.
        """
        known = [c for c in S.ACCOUNTS.fieldNames() if c in accounts.columns]
        rows = first_per_key(accounts.where("account_id != ''").select(*known), ["account_id"], known)
        return self._add_unseen("accounts", rows.select(*[F.col(c) if c in known else F.lit(None).cast("string").alias(c)
                                                          for c in S.ACCOUNTS.fieldNames()]), ["account_id"])

    def ingest_manual_transactions(self) -> DataFrame:
        """Append readable, unseen hand-typed entries; quarantine unreadable ones."""
        rejects = FD.manual_entry_rejects(self.x.entries)
        stored = self.store.read("manual_quarantine", rejects.schema)
        self.store.append("manual_quarantine", unseen_rows(stored, rejects, ["entry_id"]))
        raw = self._read("raw_transactions")
        manual = FD.manual_transactions(self.x.entries, raw.select("txn_id"))
        return self.store.append("raw_transactions", manual.select(*[
            F.col(f.name) if f.name in manual.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in raw.schema.fields]))

    def ingest(self) -> None:
        """Feed transactions, then hand-typed ones, accounts and balances."""
        self.ingest_feed_transactions()
        self.ingest_manual_transactions()
        self.ingest_feed_accounts()
        self.ingest_feed_balances()

    # -- ledger -----------------------------------------------------------------
    def _ledger_sources(self) -> tuple[DataFrame, DataFrame]:
        """Raw transactions and accounts; raw rows of unknown accounts are written to ``held_back``.

        They enter the ledger on a later run once their account is known.
        """
        raw, accounts = self._read("raw_transactions"), self._read("accounts")
        self.store.write("held_back", L.orphan_transactions(raw, accounts))
        return raw, accounts

    def built_ledger(self) -> DataFrame:
        """The stored ledger with unseen raw rows of known accounts, not written yet."""
        return L.build_ledger(self._read("ledger"), *self._ledger_sources())

    def extend_ledger(self) -> DataFrame:
        """Add unseen raw rows of known accounts to the stored ledger."""
        return self._add_unseen("ledger", L.new_ledger_rows(*self._ledger_sources()), ["txn_id"])

    def import_reviews(self) -> DataFrame:
        return self.store.write("reviews", R.import_reviews(self._read("reviews"), self.x.cells))

    def reviews_to_apply(self, reviews: DataFrame) -> DataFrame:
        """Reviews pulled since the last run, and older ones of rows that enter the ledger now.

        An old review is laid over a row once only; a prediction made since
        then stays until a newer review clears it.
        """
        through = self.store.read("reviews_through", REVIEWS_THROUGH).agg(F.max("pulled_at")).first()[0]
        cells = self.x.cells if through is None else self.x.cells.where(F.col("pulled_at") > F.lit(through))
        recent = R.latest_reviews(cells)
        entering = reviews.join(self._read("ledger").select("txn_id"), "txn_id", "left_anti")
        return recent.unionByName(entering.join(recent.select("txn_id"), "txn_id", "left_anti").select(*recent.columns))

    def seed_labels(self) -> DataFrame:
        if self.store.exists("seed_labels"):
            return self._read("seed_labels")
        return self.store.write("seed_labels", seed_labels(self.x.budget))

    def update_labels(self, ledger: DataFrame) -> DataFrame:
        return self._add_unseen("labels", L.confirmed_labels(ledger), ["txn_id"])

    def predicted_ledger(self, ledger: DataFrame) -> DataFrame:
        labels = C.label_order(self.seed_labels(), self._read("labels"))
        predictions = C.predict_categories(ledger, labels)
        return L.apply_predictions(ledger, predictions)

    def balance_history(self) -> DataFrame:
        ledger = self._read("ledger")
        snaps = B.parent_balances(self._read("raw_balances"), self._read("accounts"))
        fresh = B.balance_history(ledger, snaps, self.start, self.as_of).withColumn("run_date", F.lit(self.as_of))
        keys = ["account_name_parent", "bal_date"]
        if not self.restate:
            return self._add_unseen("balance_history", fresh, keys)
        return self.store.write("balance_history", upsert(self._read("balance_history"), fresh, keys))

    def export_reviews(self) -> DataFrame:
        """One output per review tab, rows in position order."""
        exported = R.export_reviews(self._read("ledger"), self.x.account_ref)
        n = int(exported.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ordered = exported.repartitionByRange(n, "tab", "position").sortWithinPartitions("tab", "position")
        return self.store.write("review_export", ordered, partition_by=["tab"])

    def reviewed(self) -> DataFrame:
        """Ingest everything and return the ledger with new rows and new reviews, not written yet."""
        self.ingest()
        built = self.built_ledger()
        return L.apply_reviews(built, self.reviews_to_apply(self.import_reviews()))

    def store_ledger(self, ledger: DataFrame) -> DataFrame:
        """Write the whole ledger and remember which reviews it has."""
        stored = self.store.write("ledger", ledger)
        pulls = self.store.read("reviews_through", REVIEWS_THROUGH).unionByName(self.x.cells.select("pulled_at"))
        self.store.write("reviews_through", pulls.agg(F.max("pulled_at").alias("pulled_at")))
        return stored

    def run(self) -> DataFrame:
        """The whole refresh; returns the final ledger as written."""
        applied = self.reviewed().checkpoint()
        self.update_labels(applied)
        ledger = self.store_ledger(self.predicted_ledger(applied))
        self.balance_history()
        self.export_reviews()
        return ledger

    def reset_year(self, year: int) -> DataFrame:
        """Start a year over; returns the ledger as written.

        Ledger rows dated in the year go, as do their reviews and labels.
        Their transactions enter anew from the raw table and are predicted
        from the labels that are left.  The year's balances are replaced.
        """
        ledger = self._read("ledger")
        gone = ledger.where(F.year("txn_date") == year).select("txn_id").checkpoint()
        for name in ("reviews", "labels"):
            self.store.write(name, self._read(name).join(gone, "txn_id", "left_anti").select(*STORED_SCHEMAS[name].fieldNames()))
        again = L.new_ledger_rows(self._read("raw_transactions").join(gone, "txn_id", "left_semi"), self._read("accounts")).checkpoint()
        kept = ledger.join(gone, "txn_id", "left_anti").select(*ledger.columns)
        ledger = self.store.write("ledger", kept.unionByName(self.predicted_ledger(again)))
        first, last = max(self.start, _dt.date(year, 1, 1)), min(self.as_of, _dt.date(year, 12, 31))
        if first <= last:
            snaps = B.parent_balances(self._read("raw_balances"), self._read("accounts"))
            fresh = B.balance_history(ledger, snaps, first, last).withColumn("run_date", F.lit(self.as_of))
            other = self._read("balance_history").where(F.year("bal_date") != year)
            self.store.write("balance_history", other.unionByName(fresh))
        return ledger


def refresh_inputs(inputs) -> RefreshInputs:
    """Refresh inputs from an ``Inputs`` accessor of a data folder."""
    return RefreshInputs(inputs.txn_records, inputs.fetch_log, inputs.account_snapshots,
                         inputs.manual_entries, inputs.review_cells, inputs.budget_history,
                         inputs.account_ref)


def day_after(day: _dt.date) -> _dt.datetime:
    """The end of a day (UTC)."""
    return _dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time(), _dt.timezone.utc)


def month_view(x: RefreshInputs, month_end: _dt.date, previous: _dt.date | None = None) -> RefreshInputs:
    """The inputs as they stood at the end of ``month_end`` (UTC).

    Fetches up to the end of ``previous`` are left out: what they delivered is
    stored, and stored rows win.  So are review pulls up to then, whose reviews
    are stored until a later pull replaces them.
    """
    limit = day_after(month_end)
    fetches = x.fetches.where(F.col("fetched_at") < F.lit(limit))
    cells = x.cells.where(F.col("pulled_at") < F.lit(limit))
    if previous:
        fetches = fetches.where(F.col("fetched_at") >= F.lit(day_after(previous)))
        cells = cells.where(F.col("pulled_at") >= F.lit(day_after(previous)))
    ids = fetches.select("fetch_id")
    entry_day = F.try_to_date(F.col("txn_date"), "yyyy-MM-dd")
    return RefreshInputs(
        records=x.records.join(ids, "fetch_id", "left_semi"),
        fetches=fetches,
        snapshots=x.snapshots.join(ids, "fetch_id", "left_semi"),
        entries=x.entries.where(entry_day <= F.lit(month_end)),
        cells=cells,
        budget=x.budget,
        account_ref=x.account_ref)


def month_ends(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    out = []
    y, m = first.year, first.month
    while True:
        nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
        end = nxt - _dt.timedelta(days=1)
        if end > last:
            break
        out.append(end)
        y, m = nxt.year, nxt.month
    return out


def _monthly_runs(store: TableStore, x: RefreshInputs, first: _dt.date, last: _dt.date, **kwargs):
    """One run for each month end, on what had arrived by then; its balances end with the month."""
    previous = None
    for end in month_ends(first, last):
        yield SyncRun(store, month_view(x, end, previous), as_of=end, **kwargs)
        previous = end


def monthly_replay(store: TableStore, x: RefreshInputs, first: _dt.date, last: _dt.date, **kwargs) -> DataFrame:
    """Run the whole refresh once per month end, carrying the stored tables forward."""
    ledger = None
    for run in _monthly_runs(store, x, first, last, **kwargs):
        ledger = run.run()
    return ledger


def balance_replay(store: TableStore, x: RefreshInputs, first: _dt.date, last: _dt.date, **kwargs) -> DataFrame:
    """The balance history that monthly runs leave: each adds the days up to its month end, stored days stay.

    Categories have no part in balances, so nothing is predicted.
    """
    history = None
    for run in _monthly_runs(store, x, first, last, **kwargs):
        run.store_ledger(run.reviewed())
        history = run.balance_history()
    return history


# ---- the statement run ------------------------------------------------------

@dataclass
class StatementInputs:
    lines: DataFrame
    accounts: DataFrame
    balance_files: DataFrame


class StatementRun:
    """The statement-based run: history, exports, daily balances and reports."""

    def __init__(self, store: TableStore, inputs: StatementInputs,
                 start: _dt.date = _dt.date(2023, 1, 1)):
        self.store = store
        self.x = inputs
        self.start = start

    def merge_statements(self) -> DataFrame:
        return self._add_statements(ST.normalize_statements(self.x.lines, self.x.accounts))

    def _add_statements(self, normalized: DataFrame) -> DataFrame:
        return add_unseen(self.store, "statement_history", ST.first_statements(normalized), ["txn_key"])

    def import_statement_folders(self, path: str) -> DataFrame:
        """Add the statement files in the account folders below ``path`` to the history.

        Processed files hold only the columns that their account's layout has.
        They are read together to be added.
        """
        lines = read_folder_lines(self.store.spark, path).checkpoint()
        processed = f"{self.store.root}/processed/{uuid.uuid4().hex[:12]}"
        for layout, extras in ST.LAYOUT_EXTRAS.items():
            accounts = self.x.accounts.where(F.col("layout") == layout)
            rows = ST.normalize_statements(lines.join(accounts.select("account"), "account", "left_semi"), accounts)
            absent = [c for c in ("addl_desc", "addl_cat", "addl_post_date") if c not in extras]
            (rows.drop(*absent).withColumn("folder", F.col("account")).hint("rebalance", "folder")
             .write.partitionBy("folder").parquet(f"{processed}/{layout}"))
        return self._add_statements(read_table_dir(self.store.spark, processed, S.PROCESSED_STATEMENTS))

    def _write_ordered(self, name: str, df: DataFrame, group: list[str]) -> DataFrame:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ordered = df.repartitionByRange(n, *group, "position").sortWithinPartitions(*group, "position")
        return self.store.write(name, ordered, partition_by=group or None)

    def review(self, edits: DataFrame) -> DataFrame:
        """Merge the statements, take over reviewers' edits, predict the rest, and export it all by owner."""
        history = self.store.write("statement_history", ST.reviewed_statements(self.merge_statements(), edits))
        self.export_by_owner()
        return history

    def export_by_owner(self) -> DataFrame:
        exported = ST.export_by_owner(self.store.read("statement_history", S.STATEMENT_HISTORY),
                                      self.x.accounts)
        return self._write_ordered("owner_export", exported, ["owner"])

    def export_income(self) -> DataFrame:
        exported = ST.export_income(self.store.read("statement_history", S.STATEMENT_HISTORY))
        return self._write_ordered("income_export", exported, [])

    def daily_balances(self) -> DataFrame:
        readings = ST.signed_readings(self.x.balance_files, self.x.accounts)
        observed = add_unseen(self.store, "balance_readings", readings, ["account", "bal_date"])
        return self.store.write("daily_balances", ST.daily_balances(observed, self.x.accounts, self.start))

    def balance_report(self) -> DataFrame:
        daily = self.store.read("daily_balances")
        report = ST.balance_report(daily, self.x.accounts)
        self.store.write("balance_group_totals", ST.balance_group_totals(report))
        return self.store.write("balance_report", ST.balance_sheet(report))

    def run(self) -> DataFrame:
        history = self.merge_statements()
        self.export_by_owner()
        self.export_income()
        self.daily_balances()
        self.balance_report()
        return history


# ---- the same results in DuckDB SQL ---------------------------------------------
# Naive statements of the rules above, over the input tables registered as
# views under their own names; the tests compare the jobs with them.

SEED_LABELS_SQL = r"""SELECT CAST(row_number() OVER (ORDER BY row_id) - 1 AS VARCHAR) AS txn_id, txn_desc AS txn_name, txn_cat
FROM budget_history
"""
