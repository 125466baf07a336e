"""UTF-8 text columns as numpy arrays: slices, words and polynomial hashes.

The functions work on the bytes of many documents at once, so the cost per
document is a share of a few vectorised passes instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass
class TextSlice:
    """Consecutive rows of a text column: row i holds data[offsets[i]:offsets[i + 1]]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about max_bytes; a longer text is a slice of its own.

    Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield TextSlice(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of uint64 values over all their bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=8)
def byte_codes(seed: int) -> np.ndarray:
    """A random-looking uint64 per byte value."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER) + np.uint64(seed))


_power_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd base modulo 2**64, and of its inverse."""
    held = _power_tables.get(seed)
    if held is None or len(held[0]) <= n:
        base = (_MULTIPLIER + 2 * seed) | 1
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            table = np.full(max(n + 1, SLICE_BYTES + 1), factor & (2**64 - 1), np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, out=table))
        held = _power_tables[seed] = (tables[0], tables[1])
    return held


class SpanHasher:
    """64-bit hashes of any spans of a byte array, equal for equal content."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        powers, self._inverse = _powers(len(data), seed)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_codes(seed)[data] * powers[: len(data)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all windows of `width` bytes, by start."""
        count = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:count]) * self._inverse[:count])


LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes inside words that white space (space, tab to carriage return) separates.
SPACED_WORD = np.ones(256, bool)
SPACED_WORD[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes inside words of digits, lower-case letters and everything beyond ASCII.
PLAIN_WORD = np.zeros(256, bool)
PLAIN_WORD[0x30:0x3A] = PLAIN_WORD[0x61:0x7B] = PLAIN_WORD[0x80:] = True


@dataclass
class Words:
    """Words of a slice: their byte spans, and the first word of each row."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Maximal runs of bytes marked in `inside`; no word crosses two rows."""
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    member = inside[data]
    joined = np.empty(len(data) + 1, bool)
    joined[0] = joined[-1] = False
    np.logical_and(member[1:], member[:-1], out=joined[1:-1])
    joined[offsets] = False
    starts = np.flatnonzero(member & ~joined[:-1])
    ends = np.flatnonzero(member & ~joined[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def signed(hashes: np.ndarray) -> np.ndarray:
    """uint64 hashes as the int64 that Spark's LongType holds."""
    return hashes.view(np.int64)
