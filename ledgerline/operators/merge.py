"""Keyed merges and de-duplication with explicit, deterministic winners.

``dropDuplicates`` keeps an arbitrary row, so every "first" or "last" here
orders by columns.  ``row_number() == 1`` filters are planned by Spark as a
partial per-partition top-1 (``WindowGroupLimit``) before the shuffle, so a
key that repeats many times is already reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"
_SIDE = "__side"


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first by ``order`` (which must break all ties)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def unseen_rows(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not stored, with the stored columns.

    ``incoming`` must already hold one row per key.
    """
    return incoming.join(stored.select(*keys), list(keys), "left_anti").select(*stored.columns)


def merge_keep_stored(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: incoming rows whose key is not stored are appended.

    Stored rows are never changed, so re-running with the same input adds
    nothing.  ``incoming`` must already hold one row per key.
    """
    return stored.unionByName(unseen_rows(stored, incoming, keys))


def upsert(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows replace stored rows of the same key whole; other stored rows stay.

    ``incoming`` must already hold one row per key.
    """
    kept = stored.join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))
