"""Each job against a DuckDB statement of the same result over the same input tables."""

import os

import pytest

from ledgerline import jobs
from ledgerline.plans import balances as B
from ledgerline.plans import feed as FD
from ledgerline.plans import ledger as L
from ledgerline.plans import quality as Q
from ledgerline.plans import refresh as RF
from ledgerline.plans import reports as RP
from ledgerline.plans import reviews as R
from ledgerline.plans import statements as ST
from tests.util import assert_same_rows, duck

CASES = [
    (jobs.ingest_feed_accounts, FD.INGEST_FEED_ACCOUNTS_SQL),
    (jobs.ingest_manual_transactions, FD.INGEST_MANUAL_TRANSACTIONS_SQL),
    (jobs.manual_entry_rejects, FD.MANUAL_ENTRY_REJECTS_SQL),
    (jobs.manual_entry_times, FD.MANUAL_ENTRY_TIMES_SQL),
    (jobs.fetch_completeness, FD.FETCH_COMPLETENESS_SQL),
    (jobs.fetch_failures, FD.FETCH_FAILURES_SQL),
    (jobs.sync_counts, FD.SYNC_COUNTS_SQL),
    (jobs.unseen_transaction_ids, FD.UNSEEN_TRANSACTION_IDS_SQL),
    (jobs.payload_fields, FD.PAYLOAD_FIELDS_SQL),
    (jobs.orphan_transactions, L.ORPHAN_TRANSACTIONS_SQL),
    (jobs.build_ledger, L.BUILD_LEDGER_SQL),
    (jobs.apply_reviews, L.APPLY_REVIEWS_SQL),
    (jobs.review_changes, L.REVIEW_CHANGES_SQL),
    (jobs.update_labels, L.UPDATE_LABELS_SQL),
    (jobs.exclude_savings_accounts, L.EXCLUDE_SAVINGS_ACCOUNTS_SQL),
    (jobs.import_reviews, R.IMPORT_REVIEWS_SQL),
    (jobs.dedup_prefer_confirmed, R.DEDUP_PREFER_CONFIRMED_SQL),
    (jobs.clean_reviews, R.CLEAN_REVIEWS_SQL),
    (jobs.review_grid_rejects, R.REVIEW_GRID_REJECTS_SQL),
    (jobs.seed_labels, RF.SEED_LABELS_SQL),
    (jobs.parent_balances, B.PARENT_BALANCES_SQL),
    (jobs.daily_totals, B.DAILY_TOTALS_SQL),
    (jobs.balance_history, B.BALANCE_HISTORY_SQL),
    (jobs.balance_history_signed, B.BALANCE_HISTORY_SIGNED_SQL),
    (jobs.balance_history_literal, B.BALANCE_HISTORY_LITERAL_SQL),
    (jobs.month_end_balances, B.MONTH_END_BALANCES_SQL),
    (jobs.latest_transactions, RP.LATEST_TRANSACTIONS_SQL),
    (jobs.find_by_name, RP.FIND_BY_NAME_SQL),
    (jobs.transactions_in_window, RP.TRANSACTIONS_IN_WINDOW_SQL),
    (jobs.clean_transactions, Q.CLEAN_TRANSACTIONS_SQL),
    (jobs.dedup_repeats_keep_first, Q.DEDUP_REPEATS_KEEP_FIRST_SQL),
    (jobs.repeat_histogram, Q.REPEAT_HISTOGRAM_SQL),
    (jobs.profile_txn_records, Q.PROFILE_TXN_RECORDS_SQL),
    (jobs.balance_reading_rejects, ST.BALANCE_READING_REJECTS_SQL),
    (jobs.daily_balances, ST.DAILY_BALANCES_SQL),
    (jobs.balance_report, ST.BALANCE_REPORT_SQL),
    (jobs.balance_group_totals, ST.BALANCE_GROUP_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_statement(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} data is not present")
    expected = duck(data_dir).sql(sql).fetchall()
    got = job(spark, data_dir).collect()
    assert_same_rows(got, expected, job.__name__)
