"""Packing documents into fixed-length token sequences.

Documents are encoded, closed with an end token, and cut only where they are
longer than a sequence.  The pieces are then packed: best fit by decreasing
length gives a first packing, and a local search empties its least filled
sequences.  It moves a piece into a gap, or swaps a piece for a shorter one
or for two, whenever that makes the fuller of two sequences fuller still.

Pieces are dealt at random into groups of bounded size that are packed
independently, so a group never outgrows a task.  A group of many thousand
pieces wastes at most a sequence or so.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.pretokens import distinct_pretokens, encode_pretokens
from ledgerline.session import checkpoint_root, ship_package


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool = True) -> DataFrame:
    """Encode every text and cut those longer than ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (ids of the document before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit ids; null without ``with_ids``, when tokens are only
    counted).  Of a document that is cut, all pieces but the
    first are full.  A null text counts as empty and gives the end token
    alone; repeated rows give pieces of their own.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<struct<start:long,length:long,ids:binary>>")
    def encode(texts: pa.Array) -> pa.Array:
        offsets, starts, lengths, parts = [0], [], [], []
        for _, distinct, places, counts in distinct_pretokens(texts, tokenizer_path):
            coded = encode_pretokens(distinct, tokenizer_path)
            size = np.fromiter(map(len, coded), np.int64, len(coded))
            first, each = np.cumsum(size) - size, size[places]
            ends = np.cumsum(each)
            bounds = np.append(0, ends)[np.append(0, np.cumsum(counts))]
            if with_ids:
                flat = np.fromiter((i for ids in coded for i in ids), np.uint32, int(size.sum()))
                ids = flat[np.repeat(first[places] - ends + each, each) + np.arange(int(each.sum()))]
                ids = np.insert(ids, bounds[1:], np.uint32(end_id))
            bounds += np.arange(len(bounds))
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                at = begin
                while at < end:
                    stop = at + ((end - at) % capacity or capacity)
                    starts.append(at - begin)
                    lengths.append(stop - at)
                    parts.append(ids[at:stop].tobytes() if with_ids else None)
                    at = stop
                offsets.append(len(starts))
        pieces = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(parts, pa.binary())], ["start", "length", "ids"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces)

    return (docs.select("doc_id", F.posexplode(encode(F.coalesce("text", F.lit(""))))).withColumnRenamed("pos", "piece")
            .select("doc_id", "piece", "col.*"))


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack by decreasing length, each item into the fullest bin that takes it."""
    bins: list[list[int]] = []
    by_gap: dict[int, list[int]] = {}
    gaps: list[int] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        at = bisect_left(gaps, length)
        if at == len(gaps):
            bins.append([item])
            chosen, gap = len(bins) - 1, capacity
        else:
            gap = gaps[at]
            chosen = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps.pop(at)
            bins[chosen].append(item)
        if gap > length:
            left = gap - length
            if not by_gap.setdefault(left, []):
                insort(gaps, left)
            by_gap[left].append(chosen)
    return bins


def _best_exchange(source: list[int], fuller: list[list[int]], lengths: list[int], gaps: list[int]) -> tuple | None:
    """The exchange that moves most tokens from ``source`` to a fuller bin: (tokens, bin, item, items that come back)."""
    best = (0, None, None, ())
    for item in source:
        size = lengths[item]
        for k, (other, gap) in enumerate(zip(fuller, gaps, strict=True)):
            if gap <= best[0]:
                continue
            if best[0] < size <= gap:
                best = size, k, item, ()
            for a, one in enumerate(other):
                if best[0] < size - lengths[one] <= gap:
                    best = size - lengths[one], k, item, (one,)
                for two in other[a + 1:]:
                    if best[0] < size - lengths[one] - lengths[two] <= gap:
                        best = size - lengths[one] - lengths[two], k, item, (one, two)
    return best if best[0] else None


def empty_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int, steps: int = 200, width: int = 32) -> list[list[int]]:
    """Empty underfull bins by moves and exchanges with fuller ones.

    A step moves tokens from one bin to a fuller one, which raises the sum of
    squared fills, so no arrangement comes twice and no bin is ever added.
    The search looks at the ``width`` least filled bins and ends when no
    exchange helps, when no fewer bins could hold the items, or after ``steps``.
    """
    sizes = lengths.tolist()
    least = -(-sum(sizes) // capacity)
    bins = [list(b) for b in bins]
    for _ in range(steps):
        if len(bins) <= least:
            break
        bins.sort(key=lambda b: -sum(sizes[i] for i in b))
        near = bins[-width:]
        gaps = [capacity - sum(sizes[i] for i in b) for b in near]
        for k in range(len(near) - 1, 0, -1):
            if found := _best_exchange(near[k], near[:k], sizes, gaps[:k]):
                _, other, item, back = found
                near[k][:] = [i for i in near[k] if i != item] + list(back)
                near[other][:] = [i for i in near[other] if i not in back] + [item]
                break
        else:
            break
        bins = [b for b in bins if b]
    return bins


def pack_pieces(pieces: DataFrame, capacity: int, group_size: int = 20_000) -> DataFrame:
    """Place pieces of at most ``capacity`` tokens into sequences.

    ``pieces`` needs a ``length`` column of 1 to ``capacity``; its other
    columns are kept.  Adds ``sequence_id`` and ``offset``, the place in the
    sequence; sequences have no gaps between pieces.  Pieces are dealt into
    random groups of about ``group_size``, and no piece is left out.
    """
    ship_package(pieces.sparkSession)
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = max(1, round(pieces.count() / group_size))
    columns = pieces.columns
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[columns].sort_values(["length", *columns[:2]], ignore_index=True)
        lengths = rows["length"].to_numpy()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for k, items in enumerate(empty_bins(best_fit(lengths, capacity), lengths, capacity)):
            sequence[items] = (key[0] << 32) + k
            offset[items] = np.cumsum(lengths[items]) - lengths[items]
        return rows.assign(sequence_id=sequence, offset=offset)

    group = F.pmod(F.xxhash64(*columns), F.lit(groups))
    return pieces.groupBy(group.alias("group")).applyInPandas(pack, schema)
