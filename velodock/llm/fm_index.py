"""A compressed full-text index over word numbers, searched for many patterns at once.

The text is kept as the wavelet matrix of its Burrows-Wheeler transform: one
bit vector for each bit of a word number, with running counts.  Backward search
extends all patterns to the left by one word per step.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits packed by 64 with the number of ones before each pack."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(64 * (len(bits) // 64 + 1), bool)
        padded[: len(bits)] = bits
        self.packs = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.packs), dtype=np.int64)[:-1]))

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Number of ones before each position."""
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.packs[at >> 6] & below)


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix starts in the order of their first ``depth`` words at least, by prefix doubling."""
    n = len(text)
    rank, reach = text.astype(np.int64) + 1, 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - reach)] = rank[reach:]
        key = rank * (int(rank.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        steps = np.concatenate(([1], (np.diff(key[order]) != 0).astype(np.int64)))
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(steps)
        reach *= 2
        if reach >= depth or rank.max() == n:
            return order


class FMIndex:
    """Index of a text of non-negative word numbers for patterns of up to ``depth`` words."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        order = sorted_suffixes(text, depth)
        last = text[order - 1]
        counts = np.bincount(text)
        self.first = np.concatenate(([0], np.cumsum(counts)))
        self.size = len(text)
        self.levels = []
        symbols, starts = last, np.zeros(len(counts), np.int64)
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            vector, zeros = BitVector(ones), int((~ones).sum())
            self.levels.append((bit, vector, zeros))
            one = (np.arange(len(counts)) >> bit & 1).astype(bool)
            before = vector.ones(starts)
            starts = np.where(one, zeros + before, starts - before)
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        self.starts = starts

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns with one more word on their left."""
        ends = np.concatenate((low, high))
        for bit, vector, zeros in self.levels:
            one = (word >> bit & 1).astype(bool)
            before = vector.ones(ends)
            ends = np.where(np.concatenate((one, one)), zeros + before, ends - before)
        shift = self.first[word] - self.starts[word]
        return ends[: len(low)] + shift, ends[len(low) :] + shift

    def repeated(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether each stretch ``text[start:end]`` occurs at least twice in the index."""
        found = np.zeros(len(starts), bool)
        active, at = np.arange(len(starts)), ends.copy()
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size)
        while len(active):
            at = at - 1
            low, high = self.extend(text[at], low, high)
            twice = high - low >= 2
            done = twice & (at == starts[active])
            found[active[done]] = True
            on = twice & ~done
            active, at, low, high = active[on], at[on], low[on], high[on]
        return found
