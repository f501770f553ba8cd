"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

Per-word Python objects would dominate every text job.  These helpers work on the
bytes of an Arrow column instead: a table says which bytes belong to words, and each
word's hash is a polynomial over its bytes, computed for a whole slice of documents in
a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def byte_values(word_bytes: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte that is part of words, 0 for separators."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    return np.where(word_bytes, values, np.uint64(0))


# Words split at ASCII white space only, punctuation included.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
# Runs of ASCII letters and digits and of any character beyond ASCII.
PLAIN = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


class Slice:
    """Some neighbouring documents of a column: their bytes and where each begins."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about ``size`` bytes; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Slice(first, data[bounds[first]:bounds[last]],
                    bounds[first:last + 1] - bounds[first])
        first = last


_powers = {"up": powers(BASE, SLICE_BYTES), "down": powers(INVERSE, SLICE_BYTES)}


def _power(name: str, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        return powers(BASE if name == "up" else INVERSE, n)
    return _powers[name]


def word_hashes(part: Slice, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and the bounds of each document's words."""
    v = values[part.data]
    inside = v != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = part.bounds[:-1][part.bounds[:-1] < len(v)]
    begins[edges] = inside[edges]
    at = np.flatnonzero(begins)
    bounds = np.searchsorted(at, part.bounds)
    if len(at) == 0:
        return np.zeros(0, dtype=np.uint64), bounds
    sums = np.add.reduceat(v * _power("up", len(v))[:len(v)], at)
    return mix(sums * _power("down", len(v))[at]), bounds


def windows(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Hashes of the runs of ``width`` words of one document; a shorter text is one run."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(powers(BASE, width + 1)[1:]):
        total += words[k:k + n] * factor
    return mix(total)
