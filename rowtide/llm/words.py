"""Splitting UTF-8 texts into words and hashing them, a whole Arrow column at a time.

A word's hash is the difference of two prefix sums of a polynomial over its
bytes, so one pass over the buffer hashes every word without making a Python
string of it. Work goes in pieces cut between words: memory follows the number
of words, not the length of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
PIECE_BYTES = 1 << 20
SLICE_BYTES = 4 << 20

# Bytes that end a word: space and the control characters tab to carriage return.
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True
# Every ASCII byte but letters and digits.
NON_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_rng = np.random.default_rng(7)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z


class Words(NamedTuple):
    """Words of some texts: byte span and hash of each, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP, _DOWN = _powers(PIECE_BYTES, BASE), _powers(PIECE_BYTES, pow(BASE, -1, 1 << 64))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; null reads as empty."""
    column = texts.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(bounds), np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + PIECE_BYTES, "right")))
        size = int(ends[to - 1] - low)
        up, down = (_UP, _DOWN) if size <= PIECE_BYTES else (
            _powers(size, BASE), _powers(size, pow(BASE, -1, 1 << 64)))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:low + size]] * up[:size], out=sums[1:])
        first = starts[at:to] - low
        hashes[at:to] = (sums[ends[at:to] - low] - sums[first]) * down[first]
        at = to
    return mix(hashes)


def split_words(texts: pa.Array, separators: np.ndarray, join_letters: bool = False) -> Words:
    """The words of each text: longest runs of bytes outside ``separators``.

    ``join_letters`` makes one word of single letters that stand spaced out in a row.
    """
    data, offsets = utf8(texts)
    inside = ~separators[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if join_letters and len(starts):
        single = ends - starts == 1
        joined = np.flatnonzero(single[1:] & single[:-1] & (starts[1:] - ends[:-1] == 1))
        text_of = np.searchsorted(offsets, starts[joined], "right"), np.searchsorted(offsets, starts[joined + 1], "right")
        joined = joined[text_of[0] == text_of[1]]
        starts, ends = np.delete(starts, joined + 1), np.delete(ends, joined)
    return Words(data, starts, ends, _hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text; a longer text has a range of its own."""
    offsets = utf8(texts)[1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, to
        at = to
