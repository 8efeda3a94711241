"""Daily calendars and per-entity day spines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_range(start, end) -> Column:
    """Array of the days from ``start`` to ``end`` inclusive; empty when reversed."""
    s = F.lit(start) if isinstance(start, _dt.date) else start
    e = F.lit(end) if isinstance(end, _dt.date) else end
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))


def day_spine(entities: DataFrame, start, end, day: str = "bal_date") -> DataFrame:
    """Every entity row crossed with every day of its [start, end] range.

    ``start``/``end`` may be dates or columns of ``entities``; the days are
    generated per row with ``explode(sequence(...))``, so no join is needed.
    """
    return entities.withColumn(day, F.explode(day_range(start, end)))
