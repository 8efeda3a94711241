"""Edit distances of many pairs of names at once, with numpy.

Distances are counted in whole columns of the edit matrix: the steps between
the cells of a column are one bit each, so 64 characters of a name take one
number, and each operation goes over all pairs (Myers 1999, Hyyro 2003).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pairs measured together, and the most numbers that their columns may take.
PAIRS, COLUMN_NUMBERS = 8192, 1 << 19
# A signature has one bit for each of this many kinds of characters and each of its first repeats.
KINDS, REPEATS = 64, 8
# Numbers of 64 bits for the pairs of characters in a name.
PAIR_NUMBERS = 4
ONE, ALL, TOP = np.uint64(1), np.uint64(2 ** 64 - 1), np.uint64(63)


@dataclass
class Names:
    """Names as code points in a row, with the place and length of each."""
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, names: list[str]) -> Names:
        lengths = np.fromiter(map(len, names), np.int64, len(names))
        codes = np.frombuffer("".join(names).encode("utf-32-le"), np.uint32)
        return cls(codes, np.cumsum(lengths) - lengths, lengths)

    def part(self, names: slice) -> Names:
        return Names(self.codes, self.starts[names], self.lengths[names])

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """For each code point, the number of its name and its place there."""
        name = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return name, np.arange(len(self.codes)) - self.starts[name]

    def signatures(self) -> np.ndarray:
        """Bits for the characters of each name, repeats included; one row for each repeat.

        An edit adds or removes one character at most, so names are at least
        as far apart as the bits that only one of them has.
        """
        name, _ = self.places()
        kind = self.codes % KINDS
        order = np.lexsort((kind, name))
        name, kind = name[order], kind[order]
        first = np.ones(len(name), bool)
        first[1:] = (name[1:] != name[:-1]) | (kind[1:] != kind[:-1])
        at = np.arange(len(name))
        repeat = at - np.maximum.accumulate(np.where(first, at, 0))
        few = repeat < REPEATS
        bits = np.zeros((REPEATS, len(self.lengths)), np.uint64)
        np.bitwise_or.at(bits, (repeat[few], name[few]), ONE << kind[few].astype(np.uint64))
        return bits

    def pair_signatures(self) -> np.ndarray:
        """Bits for the pairs of characters that follow each other in each name; names that share many are alike."""
        name, _ = self.places()
        first = np.flatnonzero(name[:-1] == name[1:])
        pair = self.codes[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + self.codes[first + 1] * np.uint64(0xC2B2AE3D27D4EB4F)
        pair = (pair >> np.uint64(40)) % np.uint64(64 * PAIR_NUMBERS)
        bits = np.zeros((PAIR_NUMBERS, len(self.lengths)), np.uint64)
        np.bitwise_or.at(bits, ((pair // np.uint64(64)).astype(np.int64), name[first]), ONE << pair % np.uint64(64))
        return bits


def least_distances(signature: np.ndarray, length: int, signatures: np.ndarray, sizes: np.ndarray, others: Names) -> np.ndarray:
    """Lower bounds of the distances from one name to ``others``; ``sizes`` counts the bits of their signatures."""
    unlike = np.bitwise_count(signatures[0] ^ signature[0]).astype(np.int16)
    for row, own in zip(signatures[1:], signature[1:], strict=True):
        unlike += np.bitwise_count(row ^ own)
    # The larger of the bits that only this name has and those that only the other has.
    only = (unlike + np.abs(sizes - np.int16(np.bitwise_count(signature).sum()))) >> 1
    return np.maximum(only, np.abs(others.lengths - length))


def common_bits(signatures: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bits that occur on both sides as numbers, one row for each name: the product of two rows counts the bits they share."""
    sides = [np.unpackbits(np.ascontiguousarray(x.T).view(np.uint8), axis=1) for x in (signatures, others)]
    both = sides[0].any(axis=0) & sides[1].any(axis=0)
    own, other = (side[:, both].astype(np.float32) for side in sides)
    return own, other


def possible_pairs(lengths: np.ndarray, limits: np.ndarray, sizes: np.ndarray, bits: np.ndarray,
                   other_lengths: np.ndarray, other_sizes: np.ndarray, other_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that lengths and signatures do not put beyond the limits of the first names.

    It has the bounds of ``least_distances``, for many names at once; the others stand by length.
    """
    low, high = np.searchsorted(other_lengths, (lengths - limits).min()), np.searchsorted(other_lengths, (lengths + limits).max(), side="right")
    reached = slice(low, high)
    # Names are as far apart as the bits that the larger signature does not share.
    shared = bits @ other_bits[reached].T
    near = shared >= (sizes - limits)[:, None].astype(np.float32)
    shared += limits[:, None].astype(np.float32)
    near &= shared >= other_sizes[reached].astype(np.float32)
    left, right = np.nonzero(near)
    right += low
    close = np.abs(lengths[left] - other_lengths[right]) <= limits[left]
    return left[close], right[close]


def distances(a: Names, b: Names, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Edit distances of the pairs of name ``left[i]`` of ``a`` and ``right[i]`` of ``b``.

    It is quickest if pairs of one name stand together, and names of similar length.
    """
    alphabet = np.unique(a.codes)
    found = np.searchsorted(alphabet, b.codes)
    known = alphabet[np.minimum(found, len(alphabet) - 1)] == b.codes if len(alphabet) else np.zeros(len(b.codes), bool)
    texts = np.where(known, found + 1, 0)
    own = np.searchsorted(alphabet, a.codes) + 1
    out = np.zeros(len(left), np.int64)
    at = 0
    while at < len(left):
        numbers = int(a.lengths[left[at:at + PAIRS]].max()) // 64 + 1
        part = slice(at, at + max(1, min(PAIRS, COLUMN_NUMBERS // numbers)))
        out[part] = _measure(a, b, left[part], right[part], own, texts, len(alphabet) + 1)
        at = part.stop
    return out


def _masks(a: Names, used: np.ndarray, own: np.ndarray, letters: int, numbers: int) -> np.ndarray:
    """Where each letter stands in the names ``used``, as bits: by number, name and letter."""
    masks = np.zeros((numbers, len(used) * letters), np.uint64)
    lengths = a.lengths[used]
    name = np.repeat(np.arange(len(used)), lengths)
    place = np.arange(len(name)) - (np.cumsum(lengths) - lengths)[name]
    letter = own[a.starts[used][name] + place]
    np.bitwise_or.at(masks, (place // 64, name * letters + letter), ONE << (place % 64).astype(np.uint64))
    return masks


def _measure(a: Names, b: Names, left: np.ndarray, right: np.ndarray, own: np.ndarray, texts: np.ndarray, letters: int) -> np.ndarray:
    # Pairs go by the length of the second name, so those that still have characters come first.
    order = np.argsort(-b.lengths[right], kind="stable")
    left, right = left[order], right[order]
    used, row = np.unique(left, return_inverse=True)
    numbers = int(a.lengths[used].max()) // 64 + 1
    masks = _masks(a, used, own, letters, numbers)
    base, at, lengths = row * letters, b.starts[right], b.lengths[right]
    steps = int(lengths[0])
    going = np.searchsorted(-lengths, -np.arange(steps), side="left")
    # Bits where a cell is one more, or one less, than the cell above it.
    more, less = np.full((numbers, len(left)), ALL), np.zeros((numbers, len(left)), np.uint64)
    spare = np.empty((4, len(left)), np.uint64)
    for n in going.tolist():
        letter = texts.take(at[:n])
        letter += base[:n]
        at[:n] += 1
        right_more, right_less = ONE, None
        for k in range(numbers):
            up, down = more[k, :n], less[k, :n]
            same, flat, plus, minus = spare[:, :n]
            masks[k].take(letter, out=same, mode="clip")
            np.bitwise_or(same, down, out=flat)
            if k:
                same |= right_less
            np.bitwise_and(same, up, out=minus)
            minus += up
            minus ^= up
            minus |= same
            np.bitwise_or(minus, up, out=plus)
            np.invert(plus, out=plus)
            plus |= down
            minus &= up
            carried = (plus >> TOP, minus >> TOP) if k + 1 < numbers else None
            plus <<= ONE
            plus |= right_more
            minus <<= ONE
            if k:
                minus |= right_less
            np.bitwise_and(plus, flat, out=down)
            flat |= plus
            np.invert(flat, out=flat)
            np.bitwise_or(minus, flat, out=up)
            if carried:
                right_more, right_less = carried
    result = lengths.copy()
    for k in range(numbers):
        bits = np.clip(a.lengths[left] - 64 * k, 0, 64).astype(np.uint64)
        inside = np.where(bits == 64, ALL, (ONE << np.minimum(bits, TOP)) - ONE)
        result += np.bitwise_count(more[k] & inside).astype(np.int64) - np.bitwise_count(less[k] & inside)
    out = np.empty(len(left), np.int64)
    out[order] = result
    return out
