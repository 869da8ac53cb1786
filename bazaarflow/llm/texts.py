"""Numpy views of Arrow text columns: words, word hashes and word shingles.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. Texts are handled whole. Rows are taken in small slices, as the
arrays made of one take up to fifty times its bytes; so memory follows the longest single text, not
the partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
BLOCK = 1 << 20
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (the SplitMix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64))
_LETTER[65:91] = _LETTER[97:123]
_BASE = 0x9E3779B97F4A7C15
_POWER = np.full(BLOCK + 1, _BASE, dtype=np.uint64)
_POWER[0] = 1
_POWER = np.cumprod(_POWER)
_INVERSE = np.full(BLOCK + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
_INVERSE[0] = 1
_INVERSE = np.cumprod(_INVERSE)
_PLACE = mix(np.arange(101, 101 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, offsets of the rows in them) of successive rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the offsets of the rows in these hashes."""
    space = _SPACE[data]
    edge = np.ones(len(data) + 1, dtype=bool)  # a row or a word may begin or end here
    edge[1:-1] = space[1:] | space[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & ~space)
    ends = np.flatnonzero(edge[1:] & ~space) + 1
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = int(np.searchsorted(ends, starts[i] + BLOCK, "right"))
        if j <= i:  # one word longer than a block
            word = data[starts[i] : ends[i]].tobytes().lower()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            i += 1
            continue
        part = data[starts[i] : ends[j - 1]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_LETTER[part] * _POWER[: len(part)], out=sums[1:])
        a, b = starts[i:j] - starts[i], ends[i:j] - starts[i]
        out[i:j] = (sums[b] - sums[a]) * _INVERSE[a]
        i = j
    return mix(out), np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the offsets of the rows in them.

    A row with one to four words gives its whole sequence as one shingle, a row without words
    gives none. Repeated shingles stay.
    """
    words, at = word_hashes(data, offsets)
    n = np.diff(at)
    counts = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, np.minimum(n, 1))
    out_at = np.concatenate(([0], np.cumsum(counts)))
    first = np.repeat(at[:-1] - out_at[:-1], counts) + np.arange(out_at[-1])
    padded = np.concatenate((words, np.zeros(SHINGLE_WORDS, np.uint64)))
    total = np.zeros(len(first), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        total += padded[first + k] * _PLACE[k]
    short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            whole += np.where(n[short] > k, padded[at[short] + k] * _PLACE[k], np.uint64(0))
        total[out_at[short]] = whole
    return mix(total), out_at


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every row, one array a row."""
    for _, data, offsets in slices(column):
        values, at = shingles(data, offsets)
        for a, b in zip(at[:-1], at[1:]):
            yield np.unique(values[a:b])
