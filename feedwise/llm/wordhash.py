"""Words of many texts at once, and 64-bit hashes of words and word n-grams.

A word is a maximal run of characters other than space and the control
characters tab to carriage return. Those separators are single bytes in UTF-8
and part of no other character, so words are found on the raw bytes of an Arrow
column, without a Python loop over texts or words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII but letters and digits: what is left are words without punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x2545F4914F6CDD1D)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts of about ``most`` bytes; a null text is empty."""
    column = column.fill_null("") if column.null_count else column
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        column, kind = column.cast(pa.string()), np.int32
    n = len(column)
    if not n:
        return
    _, where, data = column.buffers()
    ends = np.frombuffer(where, kind)[column.offset:column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield first, raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


class Words:
    """Words of consecutive texts: ``starts`` and ``ends`` in bytes, and ``bounds``, the texts' first words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _SEPARATOR):
        self.data = data
        inside = ~separator[data]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[cuts] = inside[cuts]
        self.starts = np.flatnonzero(begins)
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        stops[cuts - 1] = inside[cuts - 1]
        self.ends = np.flatnonzero(stops) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self._inside = inside

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A hash of each word; ``lower`` reads A-Z as a-z."""
        if not len(self):
            return np.zeros(0, np.uint64)
        sizes = self.ends - self.starts
        at = np.cumsum(sizes) - sizes
        step = np.arange(at[-1] + sizes[-1]) - np.repeat(at, sizes)
        value = (_LOWER_BYTE if lower else _BYTE)[self.data[self._inside]]
        return _mixed(np.add.reduceat(value * _powers(int(sizes.max()))[step], at))

    def room(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self))


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` word hashes, by its first word; runs over text ends are the caller's to drop."""
    size = len(words) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    out, power = np.zeros(size, np.uint64), _powers(n)
    for k in range(n):
        out += words[k:k + size] * power[k]
    return _mixed(out + np.uint64(n))
