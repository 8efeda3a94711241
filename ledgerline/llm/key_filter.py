"""A filter of fixed size for numeric keys, to leave out most unneeded rows before a shuffle.

It has a bit for each hash value, so it may let a row pass that is not
wanted, but never holds back one that is; an exact join has to follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 24
#: Spark's bitmap functions work on parts of 4096 bytes.
PART_BITS = 1 << 15


def key_filter(rows: DataFrame, key: str) -> np.ndarray:
    """The filter of all values of a long column, as bytes; it has 2 MB for any number of rows."""
    bit = F.pmod(key, F.lit(FILTER_BITS)) + 1
    parts = (rows.where(F.col(key).isNotNull()).select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for part in parts:
        bits[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return bits.ravel()


def may_hold(bits: np.ndarray, key: int) -> bool:
    """Whether the filter's rows may have this key."""
    bit = key % FILTER_BITS
    return bool(bits[bit >> 3] >> (bit & 7) & 1)


def may_hold_each(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """``may_hold`` for an array of unsigned keys."""
    bit = (keys % np.uint64(FILTER_BITS)).astype(np.int64)
    return (bits[bit >> 3] >> (bit & 7) & 1).astype(bool)
