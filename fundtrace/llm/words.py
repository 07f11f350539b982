"""Word and shingle hashes of whole Arrow batches, computed with numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
Everything is vectorised over slices of a few megabytes of text, so memory
follows the slice (or the longest single text) and not the table.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 4 << 20
LONG_WORD = 24

_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_A
    h = (h ^ (h >> np.uint64(27))) * _MIX_B
    return h ^ (h >> np.uint64(31))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a binary array that hold at most ``limit`` bytes each (one row at least)."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, and the row bounds in them."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def lowered(data: np.ndarray) -> np.ndarray:
    upper = (data >= 65) & (data <= 90)
    return data + upper.astype(np.uint8) * np.uint8(32)


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: the 64-bit hash of every word in row order, lower-cased
    unless ``lower`` is false, and for each row the index of its first word (one more at the end)."""
    data = lowered(data) if lower else data
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    inside = ~gap
    begins = inside.copy()
    begins[1:] &= gap[:-1]
    ends = inside.copy()
    ends[:-1] &= gap[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]  # a word never runs on into the next row
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(begins)
    length = np.flatnonzero(ends) + 1 - start
    hashes = length.astype(np.uint64) * _STEP
    rows = np.arange(len(start))
    for k in range(LONG_WORD):
        rows = rows[length[rows] > k]
        if not len(rows):
            break
        hashes[rows] = (hashes[rows] ^ data[start[rows] + k]) * _MIX_A + _STEP
    for row in rows[length[rows] > LONG_WORD]:
        hashes[row] = xxhash.xxh64_intdigest(data[start[row] : start[row] + length[row]].tobytes())
    return mix(hashes), np.searchsorted(start, bounds)


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``(shingles, row)``: the hash of every run of ``size`` words inside a
    row.  A row of fewer words, but not none, has all its words as one."""
    counts = np.diff(first)
    rows = np.repeat(np.arange(len(counts)), np.where(counts >= size, counts - size + 1, np.minimum(counts, 1)))
    per_row = np.bincount(rows, minlength=len(counts))
    within = np.arange(len(rows)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    at = first[:-1][rows] + within
    width = np.minimum(counts[rows], size)
    out = width.astype(np.uint64)
    for k in range(size):
        here = width > k
        word = hashes[np.where(here, at + k, 0)] if len(hashes) else np.zeros(0, np.uint64)
        out = np.where(here, (out ^ word) * _MIX_B + (word >> np.uint64(29)), out)
    return mix(out), rows
