"""Numpy views of Arrow string columns, cut into slices of bounded size.

Python tasks work on the UTF-8 bytes of a batch directly.  A slice holds
about ``limit`` bytes of whole texts, so temporary arrays stay small however
many rows a batch has; one text longer than the limit is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: The bytes that separate words: space and tab to carriage return.
BLANK_BYTES = (32, 9, 10, 11, 12, 13)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets from 0) for runs of whole texts."""
    data, bounds = byte_view(texts)
    at, rows = 0, len(bounds) - 1
    while at < rows:
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield at, data[bounds[at]:bounds[stop]], bounds[at:stop + 1] - bounds[at]
        at = stop


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` between neighbouring ``bounds``; an empty span sums to 0."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0, dtype=out.dtype)
    return out
