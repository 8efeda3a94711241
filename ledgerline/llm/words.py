"""Hashes of words and of word n-grams for whole batches of texts.

Words are what stands between blanks, with A-Z in lower case.  Hashes have
64 bits and depend on the bytes alone, so they agree between tasks.
"""

from __future__ import annotations

import numpy as np

from ledgerline.llm.buffers import BLANK_BYTES

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[list(BLANK_BYTES)] = True
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first n powers modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 20), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a slice of texts, and the word bounds of each text."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    word = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.append(False, word[:-1]) & ~edge[:-1]
    after = np.append(word[1:], False) & ~edge[1:]
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data))[starts]), np.searchsorted(starts, bounds)


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every n-gram of words, and the n-gram bounds of each text.

    A text with fewer than n words has one n-gram, all of its words; a text
    without words has none.
    """
    sizes = np.diff(bounds)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    grams = np.append(0, np.cumsum(counts))
    first = np.repeat(bounds[:-1] - grams[:-1], counts) + np.arange(grams[-1])
    padded = np.append(words, np.zeros(n, np.uint64))
    total = np.zeros(len(first), np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + padded[first + k]
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    if len(short):
        own = np.zeros(len(short), np.uint64)
        for k in range(n):
            own = own * np.uint64(_BASE) + np.where(k < sizes[short], padded[bounds[short] + k], np.uint64(0))
        total[grams[short]] = own
    return mixed(total), grams
