"""Words of Arrow text columns as NumPy arrays, without a Python object per word.

Texts are taken straight from the column's UTF-8 buffer, a slice of whole
texts at a time, so memory follows the slice (or the longest text), not the
batch. A word is a run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.

Words and word sequences are compared by 64-bit hashes. They depend only on
the text, so every task on every machine computes the same values.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACES = np.zeros(256, bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True
#: Separators for word lists without punctuation: all ASCII except letters and digits.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:128] = [not chr(i).isalnum() for i in range(128)]
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240501)).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of texts ``first_row ...``; the words of text ``i`` are ``starts[i]:starts[i + 1]``."""

    first_row: int
    starts: np.ndarray
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    sums: np.ndarray


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash step and of its inverse, grown to at least ``n`` entries."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 2**64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits of the result depend on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, bounds) for runs of whole texts of about ``slice_bytes``.

    Text ``i`` of a slice is ``bytes[bounds[i]:bounds[i + 1]]``; null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def byte_sums(data: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """Running sums from which the hash of any byte range follows."""
    up, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``begin:end``; equal bytes have equal hashes wherever they stand."""
    return mix((sums[end] - sums[begin]) * _powers["down"][begin])


def words(column: pa.Array, lower: bool = False, separators: np.ndarray = _SPACES) -> Iterator[Words]:
    """The hashed words of a text column, a slice of texts at a time.

    With ``lower``, A-Z count as a-z; other letters stay as they are. Words end
    at the bytes that ``separators`` marks.
    """
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    for first_row, data, bounds in text_slices(column):
        solid = ~separators[data]
        opens, closes = solid.copy(), solid.copy()
        opens[1:] &= ~solid[:-1]
        closes[:-1] &= ~solid[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        opens[edges] = solid[edges]
        closes[edges - 1] = solid[edges - 1]
        begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = byte_sums(data, codes)
        yield Words(first_row, np.searchsorted(begin, bounds), range_hashes(sums, begin, end), begin, end, sums)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries, built from runs of doubled length."""
    total, done, run, size = None, 0, hashes, 1
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    while True:
        if length & size:
            part = run[done:done + count]
            total = part.copy() if total is None else mix(total * np.uint64(3) + part)
            done += size
        if done == length:
            return total
        run = mix(run[:-size] * np.uint64(5) + run[size:])
        size *= 2


def first_windows(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a window of ``length`` words fits in its text, and the text of each."""
    counts = np.maximum(np.diff(starts) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    skipped = starts[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]])
    return np.arange(len(text)) + skipped[text], text


def runs(sorted_values: np.ndarray) -> np.ndarray:
    """Start of each run of equal values, followed by the length of the array."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1, [len(sorted_values)]])
