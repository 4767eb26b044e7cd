"""Texts of an Arrow column as one byte array: words, lines and their hashes without a Python loop.

Every function works on a :class:`Texts` block.  Blocks hold whole texts and at
most ``BLOCK_BYTES`` bytes, unless one text alone is longer, so the memory of a
task follows the longest text and not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_WEIGHTS = np.random.default_rng(20240501).integers(1, 2**64, 256, np.uint64, endpoint=False)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones((2, 1), np.uint64)


@dataclass
class Texts:
    """Consecutive rows of a text column; row i is ``data[offsets[i]:offsets[i + 1]]``, null is empty."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> Texts:
        """A block of only these rows, numbered anew."""
        sizes = np.diff(self.offsets)[rows]
        ends = np.cumsum(sizes)
        at = np.repeat(self.offsets[rows] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        return Texts(0, self.data[at], np.concatenate([[0], ends]))

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(self.first, LOWER[self.data], self.offsets)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Split a string column into blocks of whole texts."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield Texts(row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row])
        row = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_table(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        size = max(n, BLOCK_BYTES + 1)
        steps = np.full((2, size), 1, np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
        table = np.multiply.accumulate(steps, axis=1)
        if size > 8 * BLOCK_BYTES:
            return table
        _powers = table
    return _powers


class RangeHash:
    """64-bit hashes of any byte ranges of one array, from one prefix sum."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power_table(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_WEIGHTS[data] * up[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


class Runs(NamedTuple):
    """Byte ranges inside a block and the row each belongs to, in text order."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def counts(self, n: int) -> np.ndarray:
        return np.bincount(self.rows, minlength=n)


def row_of(texts: Texts, positions: np.ndarray) -> np.ndarray:
    """Row of each byte position (empty rows own no position)."""
    return np.searchsorted(texts.offsets, positions, "right") - 1


def words(texts: Texts, gaps: np.ndarray = WHITESPACE) -> Runs:
    """Maximal runs of bytes outside ``gaps`` (space and \\x09 to \\x0D), never across two texts."""
    ink = np.zeros(len(texts.data) + 2, bool)
    ink[1:-1] = ~gaps[texts.data]
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[texts.offsets] = True
    starts = np.flatnonzero(ink[1:] & (edge | ~ink[:-1]))
    ends = np.flatnonzero(ink[:-1] & (edge | ~ink[1:]))
    return Runs(starts, ends, row_of(texts, starts))


def lines(texts: Texts) -> Runs:
    """The \\n-separated lines of every text, without their \\n; an empty text has one empty line."""
    breaks = np.flatnonzero(texts.data == 10)
    rows = np.concatenate([row_of(texts, breaks), np.arange(len(texts))])
    ends = np.concatenate([breaks, texts.offsets[1:]])
    order = np.lexsort((ends, rows))
    rows, ends = rows[order], ends[order]
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    starts[first] = texts.offsets[rows[first]]
    return Runs(starts, ends, rows)


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``size`` words inside one text."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mix(out + hashes[i:i + n] + np.uint64(i))
    first = np.flatnonzero(rows[:n] == rows[size - 1:size - 1 + n])
    return out[first], first


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of every run of ``size`` words inside one text."""
    found, first = windows(hashes, rows, size)
    return found, rows[first]


def per_row(texts: Texts, values: np.ndarray) -> np.ndarray:
    """Sum over each row of one value for each byte."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]


def unique_per_row(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, hash) pairs, sorted."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[keep], rows[keep]
