"""Comparisons that show where feed, statements, balances and budget disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.merge import first_per_key
from ledgerline.plans.feed import posted_records, record_order
from ledgerline.schemas import MONEY


def category_budget_variance(spend: DataFrame, budget: DataFrame) -> DataFrame:
    """Monthly spend per category against the past budget's monthly average.

    Every month that the budget covers counts, also those without a row of
    the category.  Categories match exactly; one that is null or that the
    budget lacks has no average and no variance.
    """
    months = budget.agg(F.count_distinct(F.trunc("txn_date", "month"))).first()[0]
    total = F.sum(F.col("txn_amount").cast(MONEY))
    average = budget.groupBy("txn_cat").agg(F.round(total / F.lit(months), 2).cast(MONEY).alias("budget_avg"))
    return spend.join(average, "txn_cat", "left").select(
        "txn_cat", "month", "spend", "budget_avg",
        (F.col("spend") - F.col("budget_avg")).cast(MONEY).alias("variance"))


def _first_deliveries(records: DataFrame, fetches: DataFrame) -> DataFrame:
    timed = records.join(fetches.select("fetch_id", "fetched_at"), "fetch_id")
    return first_per_key(timed, ["transaction_id"], record_order())


def pending_to_posted(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Pending charges with the posted transaction that names them.

    Both sides are taken as first delivered.  A pending charge that two
    posted transactions name gives two rows.
    """
    pending = _first_deliveries(records.where("pending"), fetches).select(
        F.col("transaction_id").alias("pending_id"), F.col("date").alias("pending_date"),
        F.col("amount").cast(MONEY).alias("pending_amount"))
    posted = _first_deliveries(posted_records(records), fetches).select(
        F.col("transaction_id").alias("txn_id"), "account_id",
        F.col("pending_transaction_id").alias("pending_id"), F.col("date").alias("posted_date"),
        F.col("amount").cast(MONEY).alias("posted_amount"))
    return posted.join(pending, "pending_id").select(
        "txn_id", "account_id", "pending_id", "pending_date", "posted_date",
        F.date_diff("posted_date", "pending_date").alias("days"), "pending_amount", "posted_amount",
        (F.col("posted_amount") - F.col("pending_amount")).cast(MONEY).alias("amount_change"))


def stale_transactions(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Fields whose latest delivered value differs from the stored, first delivered one.

    One aggregation finds both versions, so a transaction that arrives in
    many fetches is reduced before the shuffle.
    """
    values = {
        "account_id": F.col("account_id"),
        "date": F.date_format("date", "yyyy-MM-dd"),
        "name": F.col("name"),
        "merchant_name": F.col("merchant_name"),
        "amount": F.col("amount").cast(MONEY).cast("string"),
        "feed_cat": F.col("personal_finance_category.primary"),
        "feed_cat_detail": F.col("personal_finance_category.detailed"),
    }
    version = F.struct(*[value.alias(name) for name, value in values.items()])
    timed = posted_records(records).join(fetches.select("fetch_id", "fetched_at"), "fetch_id")
    both = timed.groupBy(F.col("transaction_id").alias("txn_id")).agg(
        F.min_by(version, F.struct("fetched_at", "fetch_id", -F.col("rec_id"))).alias("stored"),
        F.max_by(version, F.struct("fetched_at", "fetch_id", "rec_id")).alias("latest"))
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"stored.{name}").alias("stored_value"),
                                F.col(f"latest.{name}").alias("latest_value")) for name in values])
    return (both.select("txn_id", F.inline(fields))
            .where(~F.col("stored_value").eqNullSafe(F.col("latest_value"))))


def fetch_coverage_gaps(fetches: DataFrame) -> DataFrame:
    """Runs of days that no successful fetch of a login covers, between days that one does."""
    covered = (fetches.where((F.col("status") == "ok") & (F.col("window_start") <= F.col("window_end")))
               .groupBy("parent_name", "window_start").agg(F.max("window_end").alias("window_end")))
    earlier = Window.partitionBy("parent_name").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    gaps = covered.select("parent_name", F.date_add(F.max("window_end").over(earlier), 1).alias("gap_start"),
                          F.date_sub("window_start", 1).alias("gap_end"))
    return gaps.where("gap_start <= gap_end").withColumn("days", F.date_diff("gap_end", "gap_start") + 1)


def statement_feed_overlap(history: DataFrame, links: DataFrame, feed: DataFrame) -> DataFrame:
    """Statement rows paired with the feed rows of the same account, day and amount.

    Rows that agree on all three pair up in key order, each at most once.
    """
    same = ["account_id", "txn_date", "txn_amount"]

    def numbered(rows: DataFrame, key: str) -> DataFrame:
        return rows.withColumn("__n", F.row_number().over(Window.partitionBy(*same).orderBy(key)))

    known = links.where("account_id is not null").select("account", "account_id")
    statement = numbered(history.join(known, "account").select("txn_key", "account", "txn_desc", *same), "txn_key")
    delivered = numbered(feed.select("txn_id", "txn_name", *same), "txn_id")
    return statement.join(delivered, [*same, "__n"]).select(
        "txn_key", "txn_id", "account", "account_id", "txn_date", "txn_amount", "txn_desc", "txn_name")


def reconcile_balances(balances: DataFrame, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each reported balance against the one before it and the transactions between them.

    The ledger is reduced to one total per account and day first, so the
    running totals go over days, not transactions.
    """
    reported = balances.where("bal_current is not null").select("account_id", F.col("bal_date").alias("day"), "bal_current")
    spent = (ledger.where("txn_date is not null").groupBy("account_id", F.col("txn_date").alias("day"))
             .agg(F.sum("txn_amount").alias("spent")))
    by_day = Window.partitionBy("account_id").orderBy("day")
    days = reported.join(spent, ["account_id", "day"], "full").withColumn(
        "total", F.coalesce(F.sum("spent").over(by_day), F.lit(0)))
    pairs = days.where("bal_current is not null").select(
        "account_id", F.col("day").alias("from_date"), F.lead("day").over(by_day).alias("to_date"),
        F.col("bal_current").alias("from_balance"), F.lead("bal_current").over(by_day).alias("to_balance"),
        (F.lead("total").over(by_day) - F.col("total")).cast(MONEY).alias("txn_total"))
    expected = (F.when(F.col("account_type") == "credit", F.col("from_balance") + F.col("txn_total"))
                .otherwise(F.col("from_balance") - F.col("txn_total")).cast(MONEY))
    return (pairs.where("to_date is not null").join(accounts.select("account_id", "account_type"), "account_id", "left")
            .withColumn("expected", expected)
            .select("account_id", "from_date", "to_date", "from_balance", "to_balance", "txn_total", "expected",
                    (F.col("to_balance") - F.col("expected")).cast(MONEY).alias("difference")))
