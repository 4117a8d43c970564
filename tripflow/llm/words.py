"""Word boundaries and hashes over whole columns of text.

Tasks get text as Arrow columns. These helpers work on the column's bytes with
numpy, a few megabytes at a time, so neither one long text nor a large batch
needs more than a bounded multiple of itself in memory. Words are runs of
characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text worked on at a time (a longer single text is one piece).
PIECE_BYTES = 4 << 20

_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (an invertible map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's start in them (and the end); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    column = pc.fill_null(column, "") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    if ends is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(ends, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``limit`` bytes together, or one text."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = max(first + 1, min(last, len(offsets) - 1))
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text (and in all)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    gap = _GAP[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = edge[:-1].copy()
    starts[1:] |= gap[:-1]
    starts &= ~gap
    ends = edge[1:].copy()
    ends[:-1] |= gap[1:]
    ends &= ~gap
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word's bytes, taken eight at a time."""
    size = ends - starts
    out = size.astype(np.uint64) * _MULTIPLIER
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), np.dtype("<u8"), padded.data, strides=(1,))
    long = np.flatnonzero(size > 64)
    left = np.flatnonzero(size <= 64)
    at = 0
    while len(left):
        part = eight[starts[left] + at] & _LOW_BYTES[np.minimum(size[left] - at, 8)]
        mixed = (out[left] ^ part) * _MULTIPLIER
        out[left] = mixed ^ (mixed >> np.uint64(29))
        at += 8
        left = left[size[left] > at]
    for i in long:
        out[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes())
    return mix(out)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every ``length`` consecutive word hashes, by running sums modulo 2**64."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers = np.full(len(words), _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.add.accumulate(words * powers, out=sums[1:])
    inverse = np.full(n, _BASE_INVERSE, np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    return mix((sums[length:] - sums[:n]) * inverse)


def whole_windows(before: np.ndarray, length: int) -> np.ndarray:
    """Starts (word numbers) of the windows that lie in one text, given the words before each text."""
    total = int(before[-1])
    if total < length:
        return np.zeros(0, np.int64)
    inside = np.ones(total - length + 1, bool)
    # The last length-1 words of each text start no whole window.
    steps = np.zeros(total + 1, np.int32)
    np.add.at(steps, np.maximum(before[1:] - length + 1, before[:-1]), 1)
    np.add.at(steps, before[1:], -1)
    inside &= np.cumsum(steps)[: len(inside)] == 0
    return np.flatnonzero(inside)
