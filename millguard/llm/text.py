"""Vectorized hashing of the words in Arrow text columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Hashes depend on a word's bytes only, so
they agree between tasks, machines and runs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=U64)
#: Factors of a byte by its place in the word; places beyond repeat with another factor.
PLACES = _random.integers(1, 2**62, 4096, dtype=U64) * U64(2) + U64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit codes over all their bits."""
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null counts as empty."""
    rows = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(rows.buffers()[1], np.int64)[rows.offset : rows.offset + len(rows) + 1] if len(rows) else np.zeros(1, np.int64)
    buffer = rows.buffers()[2] if len(rows) else None
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes, or one longer row: what is computed at once."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, min(end, rows)
        start = end


def spaceless(data: np.ndarray) -> np.ndarray:
    """Where UTF-8 characters of scripts without spaces begin: Thai, Lao, Burmese, Khmer, Chinese and
    Japanese. ``SPACELESS`` names the same characters in a regular expression."""
    begins = (data >= 0xE3) & (data <= 0xE9)
    at = np.flatnonzero(np.isin(data[:-1], [0xE0, 0xE1, 0xF0]))
    lead, after = data[at], data[at + 1]
    begins[at] = np.where(lead == 0xE0, (after >= 0xB8) & (after <= 0xBB), np.where(lead == 0xE1, np.isin(after, [0x80, 0x81, 0x9E, 0x9F]), (after >= 0xA0) & (after <= 0xAF)))
    return begins


SPACELESS = r"\x{E00}-\x{EFF}\x{1000}-\x{107F}\x{1780}-\x{17FF}\x{3000}-\x{9FFF}\x{20000}-\x{2FFFF}"


def words(data: np.ndarray, offsets: np.ndarray, wide: bool = False, begins: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the bounds of each row's words. With ``wide``,
    characters of three or four bytes begin words too, for scripts without spaces; else
    those at ``begins``, if given."""
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    if wide:
        first |= data >= 0xE0
    elif begins is not None:
        first |= begins
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, U64), bounds
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    codes = BYTE_CODES[data[starts[0] :]] * (PLACES[place & 4095] + (place >> 12).astype(U64))
    codes[~inside[starts[0] :]] = 0
    return mix(np.add.reduceat(codes, starts - starts[0])), bounds


@functools.lru_cache(maxsize=8)
def _powers(factor: int, size: int) -> np.ndarray:
    return np.cumprod(np.append(U64(1), np.full(size, factor, U64)))


class SpanHashes:
    """Hashes of any span of a sequence of 64-bit codes, from prefix sums. Equal spans
    have equal hashes, wherever they lie."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(len(codes), 1).bit_length()  # few sizes, so that the powers are kept
        self.down = _powers(pow(BASE, -1, 1 << 64), size)[: len(codes) + 1]
        self.sums = np.append(U64(0), np.cumsum(codes * _powers(BASE, size)[: len(codes)]))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def without(self, starts: np.ndarray, gaps: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Of the spans that are left when the code at ``gaps`` is deleted."""
        return mix((self.sums[gaps] - self.sums[starts]) * self.down[starts] + (self.sums[ends] - self.sums[gaps + 1]) * self.down[starts + 1])
