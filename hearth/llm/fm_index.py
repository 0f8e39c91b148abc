"""A compressed full-text index over word sequences: a Burrows-Wheeler transform in a wavelet matrix.

Backward search extends a match by one word to the left with two rank queries.  Suffixes are sorted by their
first ``depth`` words only, which is all that matches of up to ``depth`` words need.  Every step works on many
streamed sequences at once.
"""

from __future__ import annotations

import numpy as np


def _dense(keys: np.ndarray) -> np.ndarray:
    """Ranks of the values, equal for equal values."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def _prefix_ranks(symbols: np.ndarray, depths: tuple[int, ...]) -> list[np.ndarray]:
    """For each depth, the rank of every suffix among all by its first ``depth`` symbols (by doubling)."""
    n = symbols.size

    def joined(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
        after = np.zeros(n, dtype=np.int64)
        after[: max(0, n - shift)] = right[shift:] + 1
        return _dense(left * np.int64(n + 2) + after)

    ranks, length, found = _dense(symbols), 1, {}
    while True:
        for depth in depths:
            if length <= depth < 2 * length:
                found[depth] = ranks if depth == length else joined(ranks, ranks, depth - length)
        if len(found) == len(set(depths)):
            return [found[d] for d in depths]
        ranks, length = joined(ranks, ranks, length), 2 * length


class WaveletMatrix:
    """A sequence of symbols as one bit vector per bit of the symbol, with running counts of set bits."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for shift in range(max(1, int(size - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift) & 1 == 1
            packed = np.zeros((bits.size // 64 + 1) * 8, dtype=np.uint8)
            raw = np.packbits(bits, bitorder="little")
            packed[: raw.size] = raw
            blocks = packed.view("<u8")
            before = np.zeros(blocks.size, dtype=np.int64)
            np.cumsum(np.bitwise_count(blocks)[:-1], out=before[1:])
            self.levels.append((shift, blocks, before, int(bits.size - bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.first = self.descend(np.arange(size), np.zeros(size, dtype=np.int64))

    def descend(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for shift, blocks, before, zeros in self.levels:
            at = ends >> 6
            below = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[at] + np.bitwise_count(blocks[at] & below)
            ends = np.where((symbols >> shift) & 1 == 1, zeros + ones, ends - ones)
        return ends

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        return self.descend(symbols, ends) - self.first[symbols]


class FMIndex:
    """Index of ``words`` (ids from 1; 0 ends each indexed sequence, the last one too)."""

    def __init__(self, words: np.ndarray, depth: int):
        size = int(words.max()) + 1
        shorter, full = _prefix_ranks(words, (depth - 1, depth))
        self.depth = depth
        self.suffixes = np.argsort(full, kind="stable")
        self.transform = WaveletMatrix(words[self.suffixes - 1], size)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=size))])
        self.blocks = full[self.suffixes]  # rows that agree on depth words share a number
        # The rows that agree on depth - 1 words with each row: where a full match goes back to, to move on by a word.
        ordered = shorter[self.suffixes]
        begins = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        group = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]]) - 1
        self.low, self.high = begins[group], np.r_[begins[1:], words.size][group]

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One backward-search step: the rows that start with the word followed by what the rows given start with."""
        base = self.smaller[words]
        return base + self.transform.rank(words, low), base + self.transform.rank(words, high)

    def full_matches(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stream the sequences ``words[start:end]`` through the index, right to left.

        Keeps each sequence's matching statistic, the length of the match that begins at the current word, up to
        ``depth``.  Where it reaches ``depth``, reports the place in ``words`` and the first of the matching rows
        (they are the rows of one block).  A sequence stops where nothing matches any more; indexed ones never do.
        """
        low, high = np.zeros(starts.size, dtype=np.int64), np.full(starts.size, self.suffixes.size)
        length = np.zeros(starts.size, dtype=np.int64)
        at, places, rows = ends.copy(), [], []
        while True:
            live = (at > starts) & (high > low)
            if not live.all():
                starts, at, low, high, length = (x[live] for x in (starts, at, low, high, length))
            if not at.size:
                break
            at = at - 1
            low, high = self.extend(words[at], low, high)
            length = length + 1
            full = (length == self.depth) & (high > low)
            places.append(at[full])
            rows.append(low[full])
            back = low[full]
            low[full], high[full], length[full] = self.low[back], self.high[back], self.depth - 1
        return np.concatenate([*places, np.empty(0, np.int64)]), np.concatenate([*rows, np.empty(0, np.int64)])
