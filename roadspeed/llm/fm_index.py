"""A compressed full-text index over words: sorted suffixes, their preceding words, rank queries.

The text is a sequence of word numbers; 0 separates passages. Suffixes are
sorted by their first ``depth`` words, which is all that patterns of up to
``depth`` words need. The word before each suffix (the Burrows-Wheeler
transform) is kept as a wavelet tree: one packed bit vector per bit of the
word numbers, with running counts for constant-time rank.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits that answer how many ones precede a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, position: np.ndarray) -> np.ndarray:
        word, bit = position >> 6, (position & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class WaveletTree:
    """A sequence of numbers that answers how often one occurs before a position."""

    def __init__(self, values: np.ndarray, size: int):
        self.levels: list[tuple[int, BitVector, int]] = []
        for shift in reversed(range(max(1, (size - 1).bit_length()))):
            bits = (values >> shift) & 1
            self.levels.append((shift, BitVector(bits), int(len(bits) - bits.sum())))
            values = np.concatenate([values[bits == 0], values[bits == 1]])
        self.base = self._down(np.arange(size), np.zeros(size, dtype=np.int64))

    def _down(self, value: np.ndarray, position: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(position)
            position = np.where((value >> shift) & 1, zeros + ones, position - ones)
        return position

    def rank(self, value: np.ndarray, position: np.ndarray) -> np.ndarray:
        return self._down(value, position) - self.base[value]


def _ranks(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For every suffix, its rank by its first ``depth - 1`` and by its first ``depth`` words."""
    ranks, done = symbols.astype(np.int64), 1
    while done < depth - 1:
        step = min(done, depth - 1 - done)
        ranks, done = _joined(ranks, ranks, step), done + step
    return ranks, _joined(ranks, symbols, depth - 1)


def _joined(ranks: np.ndarray, later: np.ndarray, step: int) -> np.ndarray:
    """Ranks of each position's pair: its own rank, then what ``later`` has ``step`` further on."""
    ahead = np.zeros(len(ranks), dtype=np.int64)
    ahead[: max(0, len(ranks) - step)] = later[step:]
    return np.unique(ranks * (int(later.max()) + 1) + ahead, return_inverse=True)[1]


class FMIndex:
    """Index of separated passages; each suffix carries the id of its passage's document."""

    def __init__(self, symbols: np.ndarray, document: np.ndarray, depth: int):
        """``symbols`` ends with a 0; ``document`` holds one id per symbol."""
        self.depth = depth
        context, whole = _ranks(symbols, depth)
        order = np.argsort(whole, kind="stable")
        size = int(symbols.max()) + 1
        self.preceding = WaveletTree(symbols[order - 1], size)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size))[:-1]])
        # Suffixes that share their first depth (or depth - 1) words stand together.
        starts = np.flatnonzero(np.diff(whole[order], prepend=-1))
        self.group = np.cumsum(np.diff(whole[order], prepend=-1) != 0) - 1
        self.earliest = np.minimum.reduceat(document[order], starts)
        cuts = np.flatnonzero(np.diff(context[order], prepend=-1))
        which = np.cumsum(np.diff(context[order], prepend=-1) != 0) - 1
        self.context_low, self.context_high = cuts[which], np.append(cuts[1:], len(order))[which]

    def earliest_matches(self, text: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The least document id holding the ``depth`` words that start at each position of a passage.

        Passages ``text[first:end]`` are streamed from their last word to their
        first, all in step. The matching statistic grows by one word a step;
        at ``depth`` the interval is reported and shortened by its last word.
        Positions with fewer than ``depth`` words left get the greatest integer.
        """
        found = np.full(len(text), np.iinfo(np.int64).max)
        longest_first = np.argsort(first - end, kind="stable")
        first, end = first[longest_first], end[longest_first]
        low, high = np.zeros(len(first), dtype=np.int64), np.full(len(first), len(self.group))
        lengths = end - first
        for step in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(-lengths, -step, side="left"))
            at = end[:live] - 1 - step
            word = text[at]
            both = self.preceding.rank(np.concatenate([word, word]), np.concatenate([low[:live], high[:live]]))
            low, high = self.first[word] + both[:live], self.first[word] + both[live:]
            if step >= self.depth - 1:
                hit = low < high
                found[at[hit]] = self.earliest[self.group[low[hit]]]
                low, high = np.where(hit, self.context_low[low % len(self.group)], low), np.where(hit, self.context_high[low % len(self.group)], high)
        return found
