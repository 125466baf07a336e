"""CRC-32 checksums of many words, and of words joined by spaces, as numpy arrays.

A checksum is linear: that of two joined strings is the first one's, carried over as many zero bytes as the
second string is long, combined with the second one's by exclusive or.
"""

from __future__ import annotations

import zlib

import numpy as np

# Longer words are rare; each of them takes one call of zlib.
_SHORT = 64

_SPACE = np.uint32(zlib.crc32(b" "))


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


_STEP = _byte_table()


def _over_zero_byte(crc: np.ndarray) -> np.ndarray:
    return _STEP[crc & np.uint32(255)] ^ (crc >> np.uint32(8))


def _looked_up(tables: np.ndarray, first: np.ndarray | int, crc: np.ndarray) -> np.ndarray:
    """Carry checksums over by tables of 4 x 256 values that start at `first` in the flat array."""
    out = tables[first + (crc & np.uint32(255))]
    for j in (1, 2, 3):
        out ^= tables[first + 256 * j + ((crc >> np.uint32(8 * j)) & np.uint32(255))]
    return out


def _carry_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Tables for 0 to 63 zero bytes in one flat array, then one table for every power of two from 64."""
    table = (np.arange(256, dtype=np.uint32)[None, :] << (np.arange(4, dtype=np.uint32) * np.uint32(8))[:, None]).ravel()
    short = []
    for _ in range(_SHORT):
        short.append(table)
        table = _over_zero_byte(table)
    powers = []
    for _ in range(26):
        powers.append(table)
        table = _looked_up(table, 0, table)
    return np.concatenate(short), powers


_SHORT_TABLES, _POWER_TABLES = _carry_tables()


def carried(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The checksums' share in that of a longer string, `lengths` bytes further on."""
    out = _looked_up(_SHORT_TABLES, (lengths % _SHORT) * 1024, crc)
    rest = lengths // _SHORT
    for i in range(int(rest.max(initial=0)).bit_length()):
        rows = np.flatnonzero((rest >> i) & 1)
        out[rows] = _looked_up(_POWER_TABLES[i], 0, out[rows])
    return out


def word_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every span of data."""
    lengths = ends - starts
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    rows = np.flatnonzero(lengths <= _SHORT)
    step = 0
    while len(rows := rows[lengths[rows] > step]):
        now = state[rows]
        state[rows] = _STEP[(now ^ data[starts[rows] + step]) & np.uint32(255)] ^ (now >> np.uint32(8))
        step += 1
    state = ~state
    for i in np.flatnonzero(lengths > _SHORT).tolist():
        state[i] = zlib.crc32(data[starts[i] : ends[i]])
    return state


def run_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, longest: int) -> list[np.ndarray]:
    """For 1 to `longest` words: CRC-32 of the runs of so many consecutive spans, joined by one space, by first span."""
    single = word_checksums(data, starts, ends)
    lengths = ends - starts
    runs = [single]
    for n in range(1, longest):
        before = _over_zero_byte(runs[-1][: max(0, len(single) - n)]) ^ _SPACE
        runs.append(carried(before, lengths[n:]) ^ single[n:])
    return runs
