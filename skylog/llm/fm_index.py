"""A compressed full-text index of word sequences (FM-index over a wavelet matrix).

The index keeps the Burrows-Wheeler transform of a text as bit levels with rank counts.
Backward search extends a pattern to the left one word at a time; many patterns advance
together as arrays.
"""

from __future__ import annotations

import numpy as np


class RankedBits:
    """Bits packed into 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words[:-1]), dtype=np.int64)]
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """The number of ones before each position in ``ends``."""
        word, bit = ends >> 6, (ends & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    """Rank queries over a sequence of small numbers, one bit level at a time."""

    def __init__(self, values: np.ndarray, n_values: int):
        self.levels = []
        for shift in range(max(1, int(n_values - 1).bit_length()) - 1, -1, -1):
            bits = (values >> shift) & 1 == 1
            self.levels.append((shift, RankedBits(bits)))
            values = np.concatenate([values[~bits], values[bits]])
        every = np.arange(n_values)
        self.start = self._descend(every, np.zeros(n_values, np.int64))

    def _descend(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        for shift, bits in self.levels:
            ones = bits.ones(end)
            end = np.where((value >> shift) & 1 == 1, bits.zeros + ones, end - ones)
        return end

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``value`` occurs before its ``end``."""
        return self._descend(value, end) - self.start[value]


def _paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Ranks of the pairs ``(a, b)`` in order; equal pairs have equal ranks."""
    return np.unique(a * (int(b.max()) + 1) + b, return_inverse=True)[1]


def _shifted(ranks: np.ndarray, by: int) -> np.ndarray:
    return np.r_[ranks[by:], np.zeros(min(by, len(ranks)), ranks.dtype)]


class FmIndex:
    """Indexes passages, each with the number of its owner, for patterns of ``length`` words.

    ``words`` holds the passages as numbers from 1 on, a 0 after each; ``owners`` has the
    owner of each place.
    """

    def __init__(self, words: np.ndarray, owners: np.ndarray, length: int):
        self.words, self.length = words, length
        # Ranks of the first 1, 2, 4... words of every suffix, until they order `length` + 1.
        ranks, known, same = words, 1, None
        while known <= length:
            if known * 2 >= length and same is None:
                same = _paired(ranks, _shifted(ranks, length - known))
            ranks, known = _paired(ranks, _shifted(ranks, known)), known * 2
        suffixes = np.argsort(ranks, kind="stable")
        n_values = int(words.max()) + 1
        self.before = np.r_[0, np.cumsum(np.bincount(words, minlength=n_values))]
        self.transform = WaveletMatrix(words[suffixes - 1], n_values)
        # Suffixes that agree in `length` words lie together: a group, with its smallest owner.
        new = np.r_[True, same[suffixes[1:]] != same[suffixes[:-1]]]
        self.group = np.cumsum(new) - 1
        self.edges = np.r_[np.flatnonzero(new), len(words)]
        self.low = np.minimum.reduceat(owners[suffixes], self.edges[:-1])

    def smallest_owners(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each place, the smallest owner of an occurrence of the ``length`` words there.

        Streams the indexed passages ``starts`` to ``ends`` from right to left, all together.
        Places with fewer than ``length`` words to their passage's end get -1.
        """
        found = np.full(len(self.words), -1, np.int64)
        order = np.argsort(starts - ends, kind="stable")  # longest first: finished ones drop off the end
        starts, ends = starts[order], ends[order]
        sizes = ends - starts
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.words))
        for step in range(1, int(sizes.max(initial=0)) + 1):
            n = int(np.searchsorted(-sizes, -step, side="right"))
            at = ends[:n] - step
            word = self.words[at]
            low = self.before[word] + self.transform.rank(word, low[:n])
            high = self.before[word] + self.transform.rank(word, high[:n])
            if step >= self.length:
                # The pattern has `length` words, or one more: then its last one is given up.
                group = self.group[low]
                low, high = self.edges[group], self.edges[group + 1]
                found[at] = self.low[group]
        return found
