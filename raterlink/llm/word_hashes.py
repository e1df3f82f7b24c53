"""Hashes of words and of runs of consecutive words, as NumPy arrays.

Words are runs of characters other than space and the control characters 9 to
13.  A run of ``size`` words gets a polynomial hash modulo 2**64 of its words'
XXH64 values, so the hashes of all runs of a text come from one cumulative sum.
"""

from __future__ import annotations

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(33)
_MAX_CACHED = 1_000_000


class _WordHashes(dict):
    """XXH64 of each word, computed once; emptied when it holds a million words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MAX_CACHED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_WORDS = _WordHashes()
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and grown by doubling."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(4096, 1 << n.bit_length()), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:n]


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8; none for a null text."""
    return text.encode().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))


def hash_runs(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words, by its first word."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * _power_table(_BASE, len(word_hashes)), out=sums[1:])
    runs = (sums[size:] - sums[:n]) * _power_table(pow(_BASE, -1, 1 << 64), n)
    runs ^= runs >> _SHIFT
    runs *= _MIX
    runs ^= runs >> _SHIFT
    return runs


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the place of its first smallest one."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    low, at, span = values, np.arange(len(values)), 1
    while span < width:  # double the span, the last step overlapping
        step = min(span, width - span)
        left, right = slice(0, len(low) - step), slice(step, None)
        take = low[right] < low[left]
        low, at, span = np.where(take, low[right], low[left]), np.where(take, at[right], at[left]), span + step
    return at[:n]
