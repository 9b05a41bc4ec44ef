"""A compressed full-text index over sequences of word codes.

The index is the Burrows-Wheeler transform of the sequence in a wavelet matrix:
one rank per bit of a code tells how often the code occurs before a row. A
phrase is found from its last word to its first in as many steps as it has
words, whatever the length of the text, and all phrases are searched at once.
Places in the text come from suffix positions stored for every few words.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def _suffix_order(codes: np.ndarray) -> np.ndarray:
    """Suffixes in order; every 0 ends a passage and counts as a letter of its own."""
    ends = codes == 0
    rank = np.where(ends, np.cumsum(ends) - 1, codes.astype(np.int64) + ends.sum())
    width = 1
    while True:
        following = np.zeros_like(rank)
        following[:-width] = rank[width:] + 1
        key = rank * (max(len(codes), int(rank.max())) + 2) + following
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
        width *= 2
        if rank[order[-1]] == len(codes) - 1 or width >= len(codes):
            return order


class TextIndex:
    """Index of ``codes``: whole numbers from 1, with a 0 after each passage."""

    def __init__(self, codes: np.ndarray):
        order = _suffix_order(codes)
        self.size = len(codes)
        self.before = codes[order - 1]
        counts = np.bincount(codes)
        self.first_row = np.cumsum(counts) - counts
        self.bits, self.zeros = [], []
        level = self.before
        for bit in reversed(range(int(codes.max()).bit_length())):
            ones = (level >> bit & 1).astype(bool)
            self.bits.append((bit, np.r_[0, np.cumsum(ones)]))
            self.zeros.append(len(level) - int(ones.sum()))
            level = np.r_[level[~ones], level[ones]]
        stored = (order % SAMPLE_EVERY == 0) | (self.before == 0)
        self.place = np.where(stored, np.cumsum(stored) - 1, -1)
        self.places = order[stored]

    def _next_rows(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes that ``codes`` precede begin, counting those before ``rows``."""
        start = np.zeros_like(rows)
        for (bit, ones), zeros in zip(self.bits, self.zeros, strict=True):
            high = (codes >> bit & 1).astype(bool)
            rows = np.where(high, zeros + ones[rows], rows - ones[rows])
            start = np.where(high, zeros + ones[start], start - ones[start])
        return self.first_row[codes] + rows - start

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, place)`` of every occurrence; the rows of ``phrases`` are filled up with 0 at the end."""
        alive = np.flatnonzero(phrases.max(axis=1, initial=0) < len(self.first_row))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), self.size)
        for step in range(int(lengths.max(initial=0))):
            going = lengths[alive] > step
            code = phrases[alive, np.maximum(lengths[alive] - 1 - step, 0)]
            low = np.where(going, self._next_rows(code, low), low)
            high = np.where(going, self._next_rows(code, high), high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        times = high - low
        rows = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(alive, times), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        places, open_ = np.zeros(len(rows), np.int64), np.arange(len(rows))
        steps = 0
        while len(open_):
            known = self.place[rows] >= 0
            places[open_[known]] = self.places[self.place[rows[known]]] + steps
            open_, rows = open_[~known], rows[~known]
            rows = self._next_rows(self.before[rows], rows)
            steps += 1
        return places
