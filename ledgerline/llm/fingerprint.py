"""Document fingerprints from content-defined chunks.

A gear hash rolls over the UTF-8 bytes of a text, and a chunk ends where the
hash has enough zero bits.  A strict mask holds below the normal chunk size
and a loose one beyond it, which keeps sizes close together.  Boundaries
depend on nearby bytes alone, so an insertion changes only the chunks that
it touches.  A fingerprint is the set of chunk digests with their lengths;
the share of a document's weight that another one holds is its containment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerline.session import ship_package

LEAST, NORMAL, MOST = 16, 64, 255
STRICT, LOOSE = np.uint32(0xFF000000), np.uint32(0xF8000000)  # 8 and 5 top bits
#: A chunk is written as ten hex digits of its digest and two of its length.
DIGEST, ENTRY = 10, 12


def _gears() -> np.ndarray:
    """A fixed pseudo-random 32-bit number for every byte."""
    return np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


GEARS = _gears()


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at every byte: the sum of the last 32 bytes' gears, each shifted by its age."""
    hashes = GEARS[data]
    for step in (1, 2, 4, 8, 16):
        older = hashes[:-step] << np.uint32(step)
        hashes[step:] += older
    return hashes


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of one text end."""
    hashes = gear_hashes(data)
    loose = np.flatnonzero((hashes & LOOSE) == 0) + 1
    strict = (hashes[loose - 1] & STRICT) == 0
    ends, start, size = [], 0, len(data)
    for cut, hard in zip(loose.tolist(), strict.tolist(), strict=True):
        while cut - start > MOST:
            start += MOST
            ends.append(start)
        if cut - start >= (LEAST if hard else NORMAL):
            start = cut
            ends.append(start)
    while size - start > MOST:
        start += MOST
        ends.append(start)
    if size > start:
        ends.append(size)
    return ends


def fingerprint(text: str) -> str:
    """The sorted chunk entries of a text; an empty text has an empty fingerprint."""
    raw = text.encode()
    entries, start = set(), 0
    for end in chunk_ends(np.frombuffer(raw, np.uint8)):
        entries.add(f"{xxhash.xxh3_64_intdigest(raw[start:end]) >> 24:010x}{end - start:02x}")
        start = end
    return "".join(sorted(entries))


def likeness(one: str, other: str) -> float:
    """The share of the first fingerprint's weight that the second contains; two empty ones are alike."""
    own = {one[i:i + ENTRY] for i in range(0, len(one), ENTRY)}
    common = own & {other[i:i + ENTRY] for i in range(0, len(other), ENTRY)}
    if not own:
        return float(not other)
    return sum(int(e[DIGEST:], 16) for e in common) / sum(int(e[DIGEST:], 16) for e in own)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; a null text counts as empty."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t) for t in texts.to_pylist()], pa.string())

    return docs.select("doc_id", digest(F.coalesce("text", F.lit(""))).alias("fingerprint"))


def edited_text(text: str, other: str) -> str:
    """The text with its last quarter replaced by as many characters from the start of another."""
    changed = len(text) // 4
    return text[:len(text) - changed] + other[:changed]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, edit it with the next one, and see what stays alike.

    The next document is the one with the next higher ``doc_id``, a number;
    after the last comes the first.  Null ids come first and equal ids are in
    text order; null texts count as empty.  The result has one row per input
    row: ``doc_id``, ``n_chars``, ``edited_text_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and ``near_edited`` and ``near_next``, the shares
    of its weight that the edited and the next text contain.

    Rows are dealt to as many id ranges as there are shuffle partitions.
    Each range also gets a copy of the first row of the range after it, so
    the texts move once and no task sees more than its own range.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("at"))
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / wanted for k in range(1, wanted)]
    edges = np.unique(docs.where("doc_id is not null").approxQuantile("at", shares, 0.1 / wanted) if shares else [])

    def ranges(at: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, at.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    firsts = [tuple(r) for r in docs.groupBy(F.arrow_udf(ranges, "int")("at").alias("range")).agg(F.min("at")).orderBy("range").collect()]
    before = {at: firsts[k - 1][0] for k, (_, at) in enumerate(firsts)}  # the first range follows the last

    @F.arrow_udf("array<struct<range:int,guest:boolean>>")
    def places(at: pa.Array) -> pa.Array:
        own = ranges(at).to_pylist()
        kind = pa.list_(pa.struct([("range", pa.int32()), ("guest", pa.bool_())]))
        return pa.array([[(r, False), (before[x], True)] if x in before else [(r, False)] for r, x in zip(own, at.to_pylist(), strict=True)], kind)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, ended = None, False
        for batch in batches:
            rows = []
            for number, text, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "guest")), strict=True):
                if ended:
                    break
                prints = fingerprint(text)
                if own:
                    edited = edited_text(own[1], text)
                    other = fingerprint(edited)
                    rows.append((own[0], len(own[1]), hashlib.sha256(edited.encode()).hexdigest(), own[2], other, likeness(own[2], other), likeness(own[2], prints)))
                own, ended = (number, text, prints), guest
            columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))

    id_type = docs.schema["doc_id"].dataType
    kinds = {"doc_id": to_arrow_type(id_type), "n_chars": pa.int64(), "edited_text_sha256": pa.string(), "fingerprint": pa.string(),
             "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}
    return (docs.select("doc_id", "text", F.explode(places("at")).alias("place")).select("doc_id", "text", "place.*")
            .repartitionById(wanted, "range").sortWithinPartitions("guest", F.asc_nulls_first("doc_id"), "text")
            .mapInArrow(compare, f"doc_id {id_type.simpleString()}, n_chars long, edited_text_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double"))
