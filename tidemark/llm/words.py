"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Spark hands a task its rows as Arrow batches.  The helpers here find the words
of a block of texts and hash words and word runs without a Python object per
word.  A block holds about a quarter of a megabyte, or one longer text, so memory
stays bounded by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """256 flags: the bytes within any of the inclusive ranges."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


#: Letters, digits and everything beyond ASCII; all bytes of a non-ASCII character are 0x80 or more.
ALNUM = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but white space.
PRINTED = ~byte_class((0x20, 0x20), (0x09, 0x0D))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]

_BASE = 0xD6E8FEB86659FD95  # odd, so it has an inverse modulo 2**64
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    global _powers
    if n <= len(_powers[0]):
        return _powers[0][:n], _powers[1][:n]
    tables = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(max(n, BLOCK_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps))
    if n <= BLOCK_BYTES + 1:  # those of a longer text aren't kept
        _powers = tables[0], tables[1]
    return tables[0][:n], tables[1][:n]


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])


@dataclass
class Words:
    """The words of some texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    rows: slice
    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def text(self, i: int, j: int) -> str:
        """Words ``i`` to ``j`` (exclusive), joined by one space."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.start[i:j], self.end[i:j])).decode()

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Index and hash of every run of ``length`` consecutive words of one text."""
        n = len(self.hashes)
        if n < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(n)
        at = np.flatnonzero(left >= length)
        return at, self.spans(at, at + length)

    def spans(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Hashes of the word sequences ``i[k]:j[k]``."""
        power, inverse = _power_tables(len(self.hashes) + 1)
        total = _sums(self.hashes * power[1:])
        return _mixed((total[j] - total[i]) * inverse[i])


def words_of(column: pa.Array, word: np.ndarray, lower: bool = False) -> Iterator[Words]:
    """The words of a string column, block by block; a NULL text has none.

    ``word`` flags the bytes that words consist of.  With ``lower``, hashes
    take A-Z as a-z.
    """
    for rows, data, bounds in blocks(column, BLOCK_BYTES):
        yield _block(rows, data, bounds, word, lower)


def blocks(column: pa.Array, size: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of texts with about ``size`` bytes together: their rows, their bytes and each text's bounds there."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield slice(i, j), data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def word_bounds(data: np.ndarray, bounds: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the texts in ``data`` start and end."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word[data]
    cut = np.zeros(len(data) + 1, bool)  # a text begins here
    cut[bounds] = True
    before = np.concatenate([[False], inside[:-1]])
    start = np.flatnonzero(inside & (~before | cut))
    return start, np.flatnonzero(before & (~inside | cut))


def _block(rows: slice, data: np.ndarray, bounds: np.ndarray, word: np.ndarray, lower: bool) -> Words:
    start, end = word_bounds(data, bounds, word)
    power, inverse = _power_tables(len(data) + 1)
    total = _sums((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * power[:-1])
    hashes = _mixed((total[end] - total[start]) * inverse[start])
    return Words(rows, data, np.searchsorted(start, bounds), start, end, hashes)
