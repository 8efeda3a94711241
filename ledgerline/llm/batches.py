"""Arrow batches of bounded size from a stream of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

BATCH_BYTES, BATCH_ROWS = 4 << 20, 10_000


def rows_of(batches: Iterable[pa.RecordBatch], at_once: int = 256) -> Iterator[tuple]:
    """The rows of a task as tuples; only a few are Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, at_once):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, at_once).columns), strict=True)


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of ``rows``; each holds about ``BATCH_BYTES`` of text and bytes, or one longer row."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, (str, bytes)))
        if size >= BATCH_BYTES or len(held) >= BATCH_ROWS:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
