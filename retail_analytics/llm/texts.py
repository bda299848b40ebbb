"""Arrow text columns as numpy arrays: words, word hashes and shingles.

The operators that run Python read text through ``mapInArrow`` and work on the
UTF-8 bytes of many texts at once.  A word is a run of bytes other than
``\\x20`` and ``\\x09``-``\\x0D``; hashes treat ``A``-``Z`` as ``a``-``z`` unless
told otherwise.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.  The arrays made
#: for a slice take some hundred times as much memory.
SLICE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache
def _byte_values(fold: bool) -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold:
        values[65:91] = values[97:123]
    return values


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0, base**1, ...`` modulo 2**64, at least ``n`` of them."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is a hash."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Texts:
    """Texts that lie one after the other in ``data``; text i ends where i+1 starts."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int = 0):
        self.data, self.bounds, self.first = data, bounds, first
        self.n = len(bounds) - 1

    def prefix_hash(self, fold: bool = False) -> np.ndarray:
        """Running sums from which ``hash_of`` derives the hash of any stretch."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        sums = out[1:]
        np.take(_byte_values(fold), self.data, out=sums, mode="clip")
        sums *= powers(_BASE, len(self.data))[: len(self.data)]
        np.cumsum(sums, out=sums)
        return out

    def hash_of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the bytes from ``start`` up to ``end``."""
        inverse = powers(pow(_BASE, -1, 2**64), len(self.data) + 1)
        return mix((sums[end] - sums[start]) * inverse[start])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and where the words of each text begin."""
        space = _SPACE[self.data]
        edge = np.ones(len(space) + 1, bool)
        edge[1:-1] = space[1:] != space[:-1]
        edge[self.bounds] = True
        cuts = np.flatnonzero(edge)
        start, end = cuts[:-1], cuts[1:]
        real = ~space[start] if len(start) else np.zeros(0, bool)
        start, end = start[real], end[real]
        return start, end, np.searchsorted(start, self.bounds)


def slices(column: pa.Array, most: int | None = None) -> Iterator[Texts]:
    """The texts of an Arrow column, in runs of about ``most`` bytes."""
    most = most or SLICE_BYTES
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield Texts(data[ends[at] : ends[to]], ends[at : to + 1] - ends[at], at)
        at = to


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` successive words within each text, and each one's text.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    counts = np.diff(firsts)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), n)
    at = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + firsts[owner]
    out = np.zeros(len(at), np.uint64)
    last = firsts[owner + 1]
    for k in range(size):
        inside = at + k < last
        out = out * np.uint64(0xD6E8FEB86659FD93) + np.where(inside, words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else np.uint64(0), np.uint64(0))
        out = out ^ (out >> np.uint64(29))
    return mix(out), owner
