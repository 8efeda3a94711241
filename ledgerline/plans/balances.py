"""Daily balance history of each parent login.

``t(x)`` is a parent's ledger total on day ``x`` (0 on days without rows).
A parent's anchor is a balance snapshot ``A`` on day ``a``.

* ``anchored`` (default): the latest snapshot on or before ``as_of``.  With
  ``P(y) = sum of t(x) for x <= y``, the opening balance of day ``d`` is
  ``A + P(a) - P(d - 1)`` on either side of ``a``, so
  ``bal(d) - bal(d + 1) = t(d)``.
* ``literal``: the earliest snapshot of any date, and
  ``bal(d) = sum of t(x) for d <= x <= as_of, plus A when d <= a``, as the
  original tool computed it.

A parent without a snapshot has ``A = 0`` on ``as_of``.  A parent with ledger
rows in the window gets every day of the window; any other parent gets only
its anchor row when that falls in the window (anchored) or always
(literal).  The per-parent day spine is generated with ``sequence``; the only
window is the running sum partitioned by parent over at most one row per
day of the window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.calendar import day_range
from ledgerline.operators.merge import first_per_key
from ledgerline.schemas import MONEY
from ledgerline.plans.ledger import INPUT_CTES_SQL

PARENT = "account_name_parent"


def _money_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def parent_balances(balances: DataFrame, accounts: DataFrame, sign_credit: bool = False) -> DataFrame:
    """Sum of current balances per parent and snapshot day.

    With ``sign_credit`` the balances of credit accounts count as debts.
    Balances of accounts missing from ``accounts`` drop out.
    """
    acc = accounts.select("account_id", PARENT, "account_type")
    joined = balances.select("account_id", "bal_date", "bal_current").join(acc, "account_id")
    value = F.col("bal_current")
    if sign_credit:
        value = F.when(F.col("account_type") == "credit", -value).otherwise(value)
    return (joined.withColumn("__v", value).groupBy(PARENT, "bal_date")
            .agg(_money_sum("__v").alias("bal_current")))


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Ledger amount totals and row counts per parent and day."""
    return (ledger.where(F.col(PARENT).isNotNull() & F.col("txn_date").isNotNull())
            .groupBy(PARENT, "txn_date")
            .agg(_money_sum("txn_amount").alias("total"), F.count(F.lit(1)).alias("txn_count")))


def _anchors(snapshots: DataFrame, as_of: _dt.date | None, latest: bool) -> DataFrame:
    snaps = snapshots
    if as_of is not None:
        snaps = snaps.where(F.col("bal_date") <= F.lit(as_of))
    order = [F.col("bal_date").desc()] if latest else [F.col("bal_date").asc()]
    return first_per_key(snaps, [PARENT], order).select(
        PARENT, F.col("bal_date").alias("anchor_day"), F.col("bal_current").alias("anchor_bal"))


def balance_history(ledger: DataFrame, snapshots: DataFrame, start: _dt.date, as_of: _dt.date,
                    mode: str = "anchored") -> DataFrame:
    """Daily balances per parent over ``[start, as_of]`` (see the module notes)."""
    if start > as_of:
        raise ValueError("start must not be after as_of")
    totals = daily_totals(ledger).select(PARENT, F.col("txn_date").alias("x"), F.col("total").alias("t"))
    parents = totals.select(PARENT).unionByName(snapshots.select(PARENT)).distinct()
    if mode == "anchored":
        anchors = _anchors(snapshots, as_of, latest=True)
    elif mode == "literal":
        anchors = _anchors(snapshots, None, latest=False)
    else:
        raise ValueError(f"mode must be 'anchored' or 'literal', not {mode!r}")
    p = parents.join(anchors, PARENT, "left").select(
        PARENT, F.coalesce("anchor_day", F.lit(as_of)).alias("anchor_day"),
        F.coalesce("anchor_bal", F.lit(0).cast(MONEY)).alias("anchor_bal"))
    s, e = F.lit(start), F.lit(as_of)
    in_window = (F.col("x") >= s) & (F.col("x") <= e)
    if mode == "anchored":
        sums = totals.join(p.select(PARENT, "anchor_day"), PARENT).groupBy(PARENT).agg(
            F.coalesce(F.sum(F.when(F.col("x") <= F.col("anchor_day"), F.col("t"))), F.lit(0)).alias("Pa"),
            F.coalesce(F.sum(F.when(F.col("x") < s, F.col("t"))), F.lit(0)).alias("Ps"),
            F.max(in_window).alias("active"))
    else:
        sums = totals.join(p.select(PARENT, "anchor_day"), PARENT).groupBy(PARENT).agg(
            F.coalesce(F.sum(F.when(in_window, F.col("t"))), F.lit(0)).alias("Wall"),
            F.coalesce(F.sum(F.when(in_window & (F.col("x") >= F.col("anchor_day")), F.col("t"))),
                       F.lit(0)).alias("Wa"),
            F.max(in_window).alias("active"))
    base = p.join(sums, PARENT, "left").withColumn("active", F.coalesce("active", F.lit(False)))

    # Full window for active parents: one row per day, with that day's total.
    days = base.where(F.col("active")).withColumn("bal_date", F.explode(day_range(s, e)))
    window_totals = totals.where(in_window).select(PARENT, F.col("x").alias("bal_date"), "t")
    days = days.join(window_totals, [PARENT, "bal_date"], "left").withColumn(
        "t", F.coalesce("t", F.lit(0).cast(MONEY)))
    by_parent = Window.partitionBy(PARENT).orderBy("bal_date")
    if mode == "anchored":
        # P(d - 1) = Ps + sum of t over [start, d)
        before = F.coalesce(F.sum("t").over(by_parent.rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0))
        value = F.col("anchor_bal") + F.col("Pa") - F.col("Ps") - before
        full = days.withColumn("bal_processed", value.cast(MONEY))
        # Inactive parents: only their anchor day, when it lies in the window.
        single = base.where(~F.col("active") & (F.col("anchor_day") >= s) & (F.col("anchor_day") <= e)).select(
            PARENT, F.col("anchor_day").alias("bal_date"), F.col("anchor_bal").cast(MONEY).alias("bal_processed"))
        out = full.select(PARENT, "bal_date", "bal_processed").unionByName(single)
    else:
        after = F.coalesce(F.sum("t").over(by_parent.rowsBetween(0, Window.unboundedFollowing)),
                           F.lit(0))
        value = after + F.when(F.col("bal_date") <= F.col("anchor_day"), F.col("anchor_bal")).otherwise(F.lit(0))
        full = days.withColumn("bal_processed", value.cast(MONEY))
        outside = (F.col("anchor_day") < s) | (F.col("anchor_day") > e)
        anchor_row = base.where(~F.col("active") | outside).select(
            PARENT, F.col("anchor_day").alias("bal_date"),
            (F.col("anchor_bal") + F.when(F.col("active"), F.coalesce("Wa", F.lit(0))).otherwise(F.lit(0)))
            .cast(MONEY).alias("bal_processed"))
        out = full.select(PARENT, "bal_date", "bal_processed").unionByName(anchor_row)
    return out


def month_end_balances(history: DataFrame) -> DataFrame:
    """Each parent's balance on its last day of every month in the history."""
    return (history.withColumn("month", F.trunc("bal_date", "month").cast("date"))
            .groupBy(PARENT, "month")
            .agg(F.max_by(F.struct("bal_date", "bal_processed"), F.col("bal_date")).alias("__last"))
            .select(PARENT, "month", F.col("__last.bal_date").alias("bal_date"),
                    F.col("__last.bal_processed").alias("bal_processed")))


# ---- the same results in DuckDB SQL ---------------------------------------------
# Naive statements of the rules above, over the input tables registered as
# views under their own names; the tests compare the jobs with them.

PARENT_BALANCES_SQL = INPUT_CTES_SQL + r"""
SELECT a.account_name_parent, b.bal_date, CAST(coalesce(sum(b.bal_current), 0) AS DECIMAL(18,2)) AS bal_current
FROM bal b JOIN acc a ON b.account_id = a.account_id GROUP BY a.account_name_parent, b.bal_date
"""

DAILY_TOTALS_SQL = INPUT_CTES_SQL + r"""
SELECT account_name_parent, txn_date, CAST(coalesce(sum(txn_amount), 0) AS DECIMAL(18,2)) AS total,
       count(*) AS txn_count
FROM app WHERE account_name_parent IS NOT NULL AND txn_date IS NOT NULL
GROUP BY account_name_parent, txn_date
"""

BALANCE_HISTORY_SQL = INPUT_CTES_SQL + r""", tot AS (SELECT account_name_parent AS p, txn_date AS x, coalesce(sum(txn_amount), 0) AS t FROM app
        WHERE account_name_parent IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2),
pb AS (SELECT a.account_name_parent AS p, b.bal_date, coalesce(sum(b.bal_current), 0) AS v
       FROM bal b JOIN acc a ON b.account_id = a.account_id GROUP BY 1, 2),
par AS (SELECT p FROM tot UNION SELECT p FROM pb),
win AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(d)),
act AS (SELECT DISTINCT p FROM tot WHERE x BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
anc AS (SELECT p, bal_date AS anc_day, v AS anc_bal FROM (
          SELECT *, row_number() OVER (PARTITION BY p ORDER BY bal_date DESC) AS rn FROM pb
          WHERE bal_date <= DATE '2024-12-31') t WHERE rn = 1),
pp AS (SELECT par.p, coalesce(anc.anc_day, DATE '2024-12-31') AS anc_day, coalesce(anc.anc_bal, 0) AS anc_bal
       FROM par LEFT JOIN anc ON par.p = anc.p)
SELECT pp.p AS account_name_parent, win.d AS bal_date,
  CAST(pp.anc_bal + coalesce((SELECT sum(t) FROM tot WHERE tot.p = pp.p AND tot.x >= win.d AND tot.x <= pp.anc_day), 0)
       - coalesce((SELECT sum(t) FROM tot WHERE tot.p = pp.p AND tot.x > pp.anc_day AND tot.x < win.d), 0)
       AS DECIMAL(18,2)) AS bal_processed
FROM pp JOIN act ON act.p = pp.p CROSS JOIN win
UNION ALL
SELECT pp.p, pp.anc_day, CAST(pp.anc_bal AS DECIMAL(18,2)) FROM pp
WHERE pp.p NOT IN (SELECT p FROM act) AND pp.anc_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

BALANCE_HISTORY_SIGNED_SQL = INPUT_CTES_SQL + r""", tot AS (SELECT account_name_parent AS p, txn_date AS x, coalesce(sum(txn_amount), 0) AS t FROM app
        WHERE account_name_parent IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2),
pb AS (SELECT a.account_name_parent AS p, b.bal_date, coalesce(sum(CASE WHEN a.account_type = 'credit' THEN -b.bal_current ELSE b.bal_current END), 0) AS v
       FROM bal b JOIN acc a ON b.account_id = a.account_id GROUP BY 1, 2),
par AS (SELECT p FROM tot UNION SELECT p FROM pb),
win AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(d)),
act AS (SELECT DISTINCT p FROM tot WHERE x BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
anc AS (SELECT p, bal_date AS anc_day, v AS anc_bal FROM (
          SELECT *, row_number() OVER (PARTITION BY p ORDER BY bal_date DESC) AS rn FROM pb
          WHERE bal_date <= DATE '2024-12-31') t WHERE rn = 1),
pp AS (SELECT par.p, coalesce(anc.anc_day, DATE '2024-12-31') AS anc_day, coalesce(anc.anc_bal, 0) AS anc_bal
       FROM par LEFT JOIN anc ON par.p = anc.p)
SELECT pp.p AS account_name_parent, win.d AS bal_date,
  CAST(pp.anc_bal + coalesce((SELECT sum(t) FROM tot WHERE tot.p = pp.p AND tot.x >= win.d AND tot.x <= pp.anc_day), 0)
       - coalesce((SELECT sum(t) FROM tot WHERE tot.p = pp.p AND tot.x > pp.anc_day AND tot.x < win.d), 0)
       AS DECIMAL(18,2)) AS bal_processed
FROM pp JOIN act ON act.p = pp.p CROSS JOIN win
UNION ALL
SELECT pp.p, pp.anc_day, CAST(pp.anc_bal AS DECIMAL(18,2)) FROM pp
WHERE pp.p NOT IN (SELECT p FROM act) AND pp.anc_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

BALANCE_HISTORY_LITERAL_SQL = INPUT_CTES_SQL + r""", 
tot AS (SELECT account_name_parent AS p, txn_date AS x, coalesce(sum(txn_amount), 0) AS t FROM app
        WHERE account_name_parent IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2),
pb AS (SELECT a.account_name_parent AS p, b.bal_date, coalesce(sum(b.bal_current), 0) AS v
       FROM bal b JOIN acc a ON b.account_id = a.account_id GROUP BY 1, 2),
par AS (SELECT p FROM tot UNION SELECT p FROM pb),
win AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(d)),
act AS (SELECT DISTINCT p FROM tot WHERE x BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
anc AS (SELECT p, bal_date AS anc_day, v AS anc_bal FROM (
          SELECT *, row_number() OVER (PARTITION BY p ORDER BY bal_date) AS rn FROM pb) t WHERE rn = 1),
pp AS (SELECT par.p, coalesce(anc.anc_day, DATE '2024-12-31') AS anc_day, coalesce(anc.anc_bal, 0) AS anc_bal
       FROM par LEFT JOIN anc ON par.p = anc.p)
SELECT pp.p AS account_name_parent, win.d AS bal_date,
  CAST(coalesce((SELECT sum(t) FROM tot WHERE tot.p = pp.p AND tot.x >= win.d AND tot.x <= DATE '2024-12-31'), 0)
       + CASE WHEN win.d <= pp.anc_day THEN pp.anc_bal ELSE 0 END AS DECIMAL(18,2)) AS bal_processed
FROM pp JOIN act ON act.p = pp.p CROSS JOIN win
UNION ALL
SELECT pp.p, pp.anc_day, CAST(pp.anc_bal + CASE WHEN pp.p IN (SELECT p FROM act) THEN coalesce((SELECT sum(t) FROM tot
       WHERE tot.p = pp.p AND tot.x >= pp.anc_day AND tot.x BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'), 0) ELSE 0 END
       AS DECIMAL(18,2)) FROM pp
WHERE pp.p NOT IN (SELECT p FROM act) OR pp.anc_day NOT BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

MONTH_END_BALANCES_SQL = INPUT_CTES_SQL + r""", tot AS (SELECT account_name_parent AS p, txn_date AS x, coalesce(sum(txn_amount), 0) AS t FROM app
        WHERE account_name_parent IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2),
pb AS (SELECT a.account_name_parent AS p, b.bal_date, coalesce(sum(b.bal_current), 0) AS v
       FROM bal b JOIN acc a ON b.account_id = a.account_id GROUP BY 1, 2),
par AS (SELECT p FROM tot UNION SELECT p FROM pb),
win AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(d)),
act AS (SELECT DISTINCT p FROM tot WHERE x BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
anc AS (SELECT p, bal_date AS anc_day, v AS anc_bal FROM (
          SELECT *, row_number() OVER (PARTITION BY p ORDER BY bal_date DESC) AS rn FROM pb
          WHERE bal_date <= DATE '2024-12-31') t WHERE rn = 1),
pp AS (SELECT par.p, coalesce(anc.anc_day, DATE '2024-12-31') AS anc_day, coalesce(anc.anc_bal, 0) AS anc_bal
       FROM par LEFT JOIN anc ON par.p = anc.p),
hist AS (
SELECT pp.p AS account_name_parent, win.d AS bal_date,
  CAST(pp.anc_bal + coalesce((SELECT sum(t) FROM tot WHERE tot.p = pp.p AND tot.x >= win.d AND tot.x <= pp.anc_day), 0)
       - coalesce((SELECT sum(t) FROM tot WHERE tot.p = pp.p AND tot.x > pp.anc_day AND tot.x < win.d), 0)
       AS DECIMAL(18,2)) AS bal_processed
FROM pp JOIN act ON act.p = pp.p CROSS JOIN win
UNION ALL
SELECT pp.p, pp.anc_day, CAST(pp.anc_bal AS DECIMAL(18,2)) FROM pp
WHERE pp.p NOT IN (SELECT p FROM act) AND pp.anc_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT account_name_parent, CAST(date_trunc('month', bal_date) AS DATE) AS month, bal_date, bal_processed
FROM (SELECT *, row_number() OVER (PARTITION BY account_name_parent, date_trunc('month', bal_date)
                                   ORDER BY bal_date DESC) AS rn FROM hist) t WHERE rn = 1
"""
