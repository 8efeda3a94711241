"""Fill-in-the-middle training texts, assembled by a secondary sort.

A text is cut into prefix, middle and suffix, and written out with the middle
last, so that a model learns to fill gaps.  Two forms exist: ``psm`` puts the
prefix first, ``spm`` the suffix.  Marks stand before the parts.  Some texts
stay ``plain``, as do those that are empty or hold a mark themselves.

Texts travel as pieces of bounded length, keyed by document and place in the
output.  One shuffle brings the pieces of a document together and a sort
within the partition puts them in order (``repartitionAndSortWithinPartitions``
in terms of DataFrames).  Everything after that streams: digests are updated
piece by piece, and to restore a text its pieces are only sorted again where
they are.  No task ever holds a whole text in its new order, unless whole
texts are asked for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import rows_of, to_batches
from ledgerline.session import ship_package

#: The marks before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The parts of each form in output order: the mark, and the part's place in the text.
FORMS = {"psm": [(PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)], "spm": [(SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)]}
#: Of 100 texts, so many are rearranged; of 100 rearranged ones, so many put the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Code points in a piece.
PIECE_CHARS = 8192
#: Parts are numbered from multiples of this, their pieces from there on.
PART = 1 << 40

_HEAD = "doc_id string, n long, form string, prefix_chars long, middle_chars long"
_PIECES = f"row long, place long, {_HEAD}, piece string"
_HEAD_FIELDS = [("doc_id", pa.string()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
_PIECE_SCHEMA = pa.schema([("row", pa.int64()), ("place", pa.int64()), *_HEAD_FIELDS, ("piece", pa.string())])
_NO_HEAD = (None,) * len(_HEAD_FIELDS)


def plan(doc_id: str | None, text: str, seed: int = 1) -> tuple[str, int, int]:
    """The form of a text and its two cuts; they depend on the id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).hexdigest()
    a, b, kind, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    cuts = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    if not text or kind % 100 >= REARRANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", *cuts
    return ("spm" if order % 100 < SUFFIX_FIRST else "psm"), *cuts


def _emitted(rows: Iterable[tuple], seed: int) -> Iterator[tuple]:
    """The pieces of every text with their places in the output; the first one says what the text becomes."""
    for row, doc_id, text in rows:
        text = text or ""
        form, first, second = plan(doc_id, text, seed)
        head = (doc_id, len(text), form, *((None, None) if form == "plain" else (first, second - first)))
        parts = [text[:first], text[first:second], text[second:]]
        place = 0
        for mark, part in [("", text)] if form == "plain" else [(mark, parts[k]) for mark, k in FORMS[form]]:
            for at in range(0, max(len(part), 1), PIECE_CHARS):
                yield row, place, *(_NO_HEAD if place else head), (mark if at == 0 else "") + part[at:at + PIECE_CHARS]
                place += 1


def _mapped(df: DataFrame, change: Callable[[Iterator[tuple]], Iterator[tuple]], ddl: str, schema: pa.Schema) -> DataFrame:
    return df.mapInArrow(lambda batches: to_batches(change(rows_of(batches)), schema), ddl)


def infilled_pieces(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The rearranged texts of ``docs`` (doc_id, text) as ordered pieces.

    Returns ``row`` (one number for each input row), ``place``, ``doc_id`` (as
    text), ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars``
    and ``piece``.  What describes the document stands on its first piece
    only.  All pieces of a row are in one partition, sorted by place.  A null
    text counts as empty, a null id as an empty id.  Repeated rows and ids
    stay rows of their own; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string").alias("doc_id"), "text")
    return _mapped(rows, lambda found: _emitted(found, seed), _PIECES, _PIECE_SCHEMA).repartition("row").sortWithinPartitions("row", "place")


def _documents(rows: Iterable[tuple]) -> Iterator[tuple[int, tuple, Iterator[str]]]:
    """(row, what the first piece says, all pieces in order) of each document in a sorted partition."""
    for row, found in groupby(rows, itemgetter(0)):
        first = next(found)
        yield row, first[2:-1], (x[-1] for x in _after(first, found))


def _after(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def infilled_texts(pieces: DataFrame) -> DataFrame:
    """Whole output texts (``doc_id, n, form, prefix_chars, middle_chars, text``) from ordered pieces."""
    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((*head, "".join(found)) for _, head, found in _documents(rows))

    return _mapped(pieces, join, f"{_HEAD}, text string", pa.schema([*_HEAD_FIELDS, ("text", pa.string())]))


def restored_parts(form: str, pieces: Iterable[str]) -> Iterator[tuple[int, str]]:
    """(place in the original, text) for an output text that comes in pieces, cut anywhere.

    Only the form and the text itself are used: the marks in it tell where
    the parts begin, also where a mark is split between pieces.
    """
    if form == "plain":
        yield from enumerate(pieces)
        return
    waiting, held, place = list(FORMS[form]), "", 0
    for piece in pieces:
        held += piece
        while waiting and (at := held.find(waiting[0][0])) >= 0:
            if at:
                yield place, held[:at]
            mark, part = waiting.pop(0)
            held, place = held[at + len(mark):], part * PART
        # A mark may have begun at the end of this piece.
        keep = len(PREFIX) - 1 if waiting else 0
        if len(held) > keep:
            yield place, held[:len(held) - keep]
            held, place = held[len(held) - keep:], place + 1
    if held:
        yield place, held


_DIGEST_FIELDS = [*_HEAD_FIELDS, ("output_sha256", pa.string())]


def infilled_digests(pieces: DataFrame) -> DataFrame:
    """Digests of every output text and of the text restored from it.

    Takes ordered pieces; returns ``doc_id, n, form, prefix_chars,
    middle_chars, output_sha256, restored_sha256``, one row per document.
    The first pass updates the digest of the output and gives each piece its
    place in the original.  Documents stay in their partitions, so restoring
    the order is a local sort, and a second pass digests the restored text.
    """
    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row, head, found in _documents(rows):
            output = hashlib.sha256()

            def seen(found: Iterator[str] = found, output=output) -> Iterator[str]:
                for piece in found:
                    output.update(piece.encode())
                    yield piece

            for place, piece in restored_parts(head[2], seen()):
                yield row, place, *_NO_HEAD, None, piece
            yield row, -1, *head, output.hexdigest(), None

    def restore(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, head, found in _documents(rows):
            text = hashlib.sha256()
            for piece in found:
                text.update((piece or "").encode())
            yield *head, text.hexdigest()

    places = _mapped(pieces, read, f"row long, place long, {_HEAD}, output_sha256 string, piece string",
                     pa.schema([("row", pa.int64()), ("place", pa.int64()), *_DIGEST_FIELDS, ("piece", pa.string())]))
    return _mapped(places.sortWithinPartitions("row", "place"), restore, f"{_HEAD}, output_sha256 string, restored_sha256 string",
                   pa.schema([*_DIGEST_FIELDS, ("restored_sha256", pa.string())]))
