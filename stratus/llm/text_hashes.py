"""Word and shingle hashes of whole texts, computed over Arrow buffers without a Python loop per word.

A word is a run of bytes other than space and the controls tab to carriage return, with A-Z in
lower case. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19  # arrays of 8 bytes per byte of text then stay in the cache
_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _chunk_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(CHUNK_BYTES)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 1 to ``n`` of the odd step, and 0 to ``n`` - 1 of its inverse, modulo 2**64."""
    inverse = np.full(n, pow(int(_STEP), -1, 1 << 64), np.uint64)
    inverse[:1] = 1
    return np.multiply.accumulate(np.full(n, _STEP)), np.multiply.accumulate(inverse)


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and row offsets of runs of texts of half a MB or one text; nulls are empty texts."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text where its words start in that list (one more at the end)."""
    inside = _IN_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    # A word's bytes are weighed by their place in the data; its start then takes that place out of their sum.
    powers, inverse = _chunk_powers() if len(data) <= CHUNK_BYTES else _powers(len(data))
    terms = _BYTE[data]
    terms *= powers[: len(data)]
    sums = np.cumsum(terms)
    hashes = (sums[stops - 1] - sums[starts] + terms[starts]) * inverse[starts]
    return mixed(hashes + (stops - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorting beats the hash table of ``np.unique`` on short arrays."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles.

    A text with fewer words has its whole sequence as one shingle, one without words none.
    """
    for _, data, offsets in text_chunks(column):
        words, first = word_hashes(data, offsets)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs = mixed(runs * _STEP + words[k : k + len(runs)])
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield distinct(runs[a : b - width + 1])
            elif b > a:
                short = np.uint64(b - a)
                for word in words[a:b]:
                    short = mixed(np.array([short]) * _STEP + word)[0]
                yield np.array([short])
            else:
                yield np.zeros(0, np.uint64)
