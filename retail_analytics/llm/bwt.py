"""Burrows-Wheeler transforms of sets of short symbol strings, and their merge.

Strings have equal length and symbols of up to 48 bits; 0 marks the end.  The
merge never sorts suffixes anew.  It starts with the shards one after the other
and refines the interleaving: taking the suffixes in the order so far and
dealing them out, stably, by the symbol before each, gives an order that is
right for one symbol more.  Where two neighbours part for the first time tells
the length of their common prefix.
"""

from __future__ import annotations

import numpy as np


def _by_symbol(symbols: np.ndarray) -> np.ndarray:
    """Stable order of 48-bit symbols."""
    order = np.argsort((symbols & np.uint64(0xFFFF)).astype(np.uint16), kind="stable")
    for shift in (16, 32):
        digit = ((symbols[order] >> np.uint64(shift)) & np.uint64(0xFFFF)).astype(np.uint16)
        order = order[np.argsort(digit, kind="stable")]
    return order


def transform(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The transform of the rows of ``strings``, and the suffix at each place.

    Suffix ``i * (width + 1) + p`` is string i from its symbol p.
    """
    count, width = strings.shape
    before = np.zeros((count, width + 1), np.uint64)
    before[:, 1:] = strings
    before = before.ravel()
    suffixes = np.arange(len(before))
    for _ in range(width + 1):
        suffixes = suffixes[_by_symbol(before[suffixes])]
        suffixes = np.where(suffixes % (width + 1), suffixes - 1, suffixes + width)
    return before[suffixes], suffixes


def merge(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each place of the merged order comes from, and common prefixes.

    The first array numbers the places of all transforms one after the other;
    the second has the symbols shared with the place before, up to ``depth``.
    """
    symbols = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint16), [len(t) for t in transforms])
    block = np.zeros(len(symbols), np.int64)
    common = np.full(len(symbols), depth)
    common[:1] = 0
    source = np.arange(len(symbols))
    for length in range(depth):
        dealt = _by_symbol(before := symbols[source])
        before, was, shard = before[dealt], block[dealt], shard[dealt]
        parts = np.append(False, (before[1:] != before[:-1]) | (was[1:] != was[:-1]))[: len(symbols)]
        common[parts & (common == depth)] = length
        block = np.cumsum(parts)
        source[np.argsort(shard, kind="stable")] = np.arange(len(symbols))
    return source, common
