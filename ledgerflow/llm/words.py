"""Word and word-sequence hashes of Arrow string columns, computed with numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Hashes are 64 bits wide; the same words give the
same hash in every task.  Texts are never cut: callers walk a column in slices
of bounded size, and a text longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = b" \t\n\v\f\r"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """Words of several texts: text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def spans(self) -> Iterator[tuple[int, int]]:
        return zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, np.uint64(base))
    steps[0] = 1
    return np.multiply.accumulate(steps)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    powers = _powers(int(_BASE), max(len(values), 1).bit_length())
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    shift = _powers(int(_BASE_INVERSE), max(len(sums), 1).bit_length())
    return mix((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; empty if there are fewer words."""
    starts = np.arange(max(len(hashes) - length + 1, 0))
    return span_hashes(prefix_sums(hashes), starts, starts + length)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of a string or list column: at most ``size`` bytes or items each, or one longer value."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int32)
    first = 0
    while first < len(column):
        last = max(int(np.searchsorted(offsets, int(offsets[first]) + size, "right")) - 1, first + 1)
        yield first, column.slice(first, last - first)
        first = last


def word_hashes(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text, null counting as empty; ``lower`` folds A to Z first."""
    column = texts.cast(pa.binary()).fill_null(b"")
    if not len(column):
        return Words(np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint8))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds -= bounds[0]
    if lower:
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        data = table[data]
    inside = np.ones(256, bool)
    inside[list(SPACES)] = False
    inside = inside[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = span_hashes(prefix_sums(data.astype(np.uint64) + np.uint64(1)), starts, stops)
    return Words(hashes, np.searchsorted(starts, bounds), starts, stops, data)
