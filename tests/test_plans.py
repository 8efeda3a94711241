"""Plan shape: filters and column pruning reach the scans, no Python in relational jobs."""

import os

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import feed as FD
from ledgerline.sources.tables import Inputs

from tests.util import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_relational_jobs_run_without_python(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for job in (jobs.build_ledger, jobs.daily_totals, jobs.sync_counts, jobs.review_grid_rejects,
                jobs.balance_history, jobs.normalize_statements, jobs.clean_transactions):
        plan = _plan(job(spark, data_dir))
        assert "PythonEval" not in plan and "MapInPandas" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.payload_fields(spark, data_dir))
    assert "ReadSchema: struct<rec_id:bigint,extra:string>" in plan
    plan = _plan(jobs.fetch_failures(spark, data_dir))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,error)]" in plan


def test_dedup_limits_each_key_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.feed_raw(__import__("ledgerline.sources.tables", fromlist=["Inputs"]).Inputs(
        spark, os.path.join(data_root, "sf0.001"))))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_first_deliveries_are_picked_without_their_payload(spark, data_root):
    x = Inputs(spark, os.path.join(data_root, "sf0.001"))
    plan = FD.feed_transactions(x.txn_records, x.fetch_log)._jdf.queryExecution().optimizedPlan().toString()
    # The columns that a scan of the records hands to the first window over them.
    first = plan[plan.rindex("Window [row_number()"):]
    assert "transaction_id" in first and "extra" not in first.split("Relation")[0]


def test_a_delivery_stored_twice_or_without_id_gives_one_row(spark, data_root):
    x = Inputs(spark, os.path.join(data_root, "sf0.001"))
    records = x.txn_records.where("not pending").limit(20).cache()
    nameless = records.withColumn("transaction_id", F.lit(None).cast("string"))
    once = FD.feed_transactions(records.unionByName(nameless), x.fetch_log)
    twice = FD.feed_transactions(records.unionByName(records).unionByName(nameless).unionByName(nameless), x.fetch_log)
    assert once.where("txn_id is null").count() == 1
    assert_same_rows(twice.collect(), once.collect())


def test_first_deliveries_are_picked_once_for_feed_and_manual_rows(spark, data_root):
    x = Inputs(spark, os.path.join(data_root, "sf0.001"))
    picks = [df._jdf.queryExecution().optimizedPlan().toString().count("Window [row_number()") for df in (jobs.feed_raw(x), jobs.raw_all(x))]
    assert picks[1] == picks[0] + 1  # the one more is for hand-typed entries
    feed = {r.txn_id for r in jobs.feed_raw(x).select("txn_id").collect()}
    assert feed == {r.txn_id for r in FD.feed_ids(x.txn_records, x.fetch_log).collect()}


def test_manual_entries_are_added_without_sorting_all_known_ids(spark, data_root):
    x = Inputs(spark, os.path.join(data_root, "sf0.001"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        known = spark.range(1000).select(F.col("id").cast("string").alias("txn_id"))
        plan = _plan(FD.manual_transactions(x.manual_entries, known))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The ids go from the exchange straight into the lookup.
    above = plan[:plan.index("Range (0, 1000")].splitlines()
    lookup = max(k for k, line in enumerate(above) if "ShuffledHashJoin" in line)
    assert "LeftSemi" in above[lookup] and not any("Sort [" in line for line in above[lookup:])
