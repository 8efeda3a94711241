"""Pre-token splitting and encoding for byte-level BPE tokenizers.

A byte-level BPE tokenizer first splits a text into pre-tokens (a word with
the blank before it, a run of digits, of signs or of white space) and then
encodes each one on its own.  Word frequencies are so uneven that encoding
every distinct pre-token of a batch once, instead of every occurrence, is
several times faster and gives the same ids.

The split works on whole batches with numpy.  It follows the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import functools
import json
import os
import re
import sys
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from ledgerline.llm.buffers import text_slices

SIGN, LETTER, NUMBER, SPACE = range(4)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
SHORT_ENDINGS = "stmd"
LONG_ENDINGS = ("re", "ve", "ll")


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    table[list(WHITE_SPACE)] = SPACE
    return table


@functools.cache
def load_tokenizer(path: str):
    """The tokenizer in a ``tokenizer.json`` file, once per process.

    Only tokenizers that split as described above are accepted.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    before = settings.get("pre_tokenizer") or {}
    if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True) or settings.get("normalizer"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.cache
def _special_ids(path: str) -> dict[str, int]:
    return {token.content: number for number, token in load_tokenizer(path).get_added_tokens_decoder().items()}


@functools.cache
def _special_pattern(path: str) -> re.Pattern | None:
    found = sorted(_special_ids(path), key=len, reverse=True)
    return re.compile("|".join(map(re.escape, found))) if found else None


@functools.cache
def _pieces_encoder(path: str) -> Callable[[str], list[int]]:
    """A function from one pre-token to its ids.

    When the merges of a byte-level BPE stand in the order of the ids that
    they make, ranking merges by id is the same thing, and ``tiktoken``'s
    encoder gives the same ids in a quarter of the time.
    """
    tokenizer = load_tokenizer(path)
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    vocabulary = model["vocab"]
    merges = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merges != sorted(merges) or model.get("dropout") or model.get("ignore_merges"):
        return lambda piece: tokenizer.encode(piece, add_special_tokens=False).ids
    import tiktoken

    # Printable stand-ins of the byte-level alphabet: most bytes stand for themselves.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = _special_ids(path)
    ranks = {bytes(byte_of[c] for c in token): number for token, number in vocabulary.items() if token not in special}
    encoding = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    return encoding.encode_ordinary


def encode_pretokens(pieces: pa.Array, path: str) -> list[list[int]]:
    """The ids of each pre-token, special tokens included."""
    encode, special = _pieces_encoder(path), _special_ids(path)
    return [[special[p]] if p in special else encode(p) for p in pieces.to_pylist()]


def split_pretokens(data: np.ndarray, bounds: np.ndarray, special: re.Pattern | None) -> tuple[pa.Array, np.ndarray]:
    """All pre-tokens of a slice in order, and how many each text has."""
    if not len(data):
        return pa.array([], pa.string()), np.zeros(len(bounds) - 1, np.int64)
    text = data.tobytes().decode("utf-8")
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = _classes()[points]
    at_byte = np.zeros(len(points) + 1, np.int64)
    np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000), out=at_byte[1:])

    first = np.zeros(len(points) + 1, bool)  # where a text, or a part between special tokens, begins
    first[np.searchsorted(at_byte, bounds)] = True
    inside = [m.span() for m in special.finditer(text)] if special else []
    for begin, end in inside:
        if not first[begin + 1:end].any():
            first[[begin, end]] = True

    blank, space = kind == SPACE, points == 0x20
    start = first[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    start[:-1] |= blank[:-1] & ~blank[1:] & ~first[1:-1]  # the last blank before a word
    start[1:] &= ~(space[:-1] & ~blank[1:]) | first[1:-1]  # which a space joins

    def begins(i: int) -> None:
        if i < len(start):
            start[i] = True

    for i in np.flatnonzero(start & (points == 0x27)).tolist():
        if i + 1 < len(start) and not first[i + 1] and text[i + 1] in SHORT_ENDINGS:
            start[i + 1] = False
            begins(i + 2)
        elif i + 2 < len(start) and not first[i + 1:i + 3].any() and text[i + 1:i + 3] in LONG_ENDINGS:
            start[i + 1] = False
            begins(i + 3)
    for begin, end in inside:
        if first[begin] and first[end]:
            start[begin + 1:end] = False

    cuts = at_byte[np.flatnonzero(start)]
    offsets = np.append(cuts, len(data)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(offsets), pa.py_buffer(data))
    return pieces, np.diff(np.searchsorted(cuts, bounds))


def distinct_pretokens(texts: pa.Array, path: str):
    """Yield (first row, distinct pre-tokens, their places in order, counts per text) by slice."""
    special = _special_pattern(path)
    for at, data, bounds in text_slices(texts, 1 << 21):
        pieces, counts = split_pretokens(data, bounds, special)
        coded = pieces.dictionary_encode()
        yield at, coded.dictionary, coded.indices.to_numpy(), counts
