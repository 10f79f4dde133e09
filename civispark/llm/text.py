"""Words and word shingles of Arrow text columns as 64-bit hashes.

The texts stay UTF-8 bytes in one NumPy array, so no Python string is made per
word. A word is a run of bytes other than space and 0x09-0x0D, with A-Z folded
to lower case. Two different words get the same hash with a chance of about
2**-64.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Rows handled together, so that a row number and 51 bits of a hash share a 64-bit sort key.
ROWS = 1 << 13
_SEGMENT = 1 << 20
_random = np.random.default_rng(20240611)
_ODD = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``length`` powers of an odd base and of its inverse, modulo 2**64."""
    return _powers(-(-length // _SEGMENT) * _SEGMENT)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    base = int(_ODD[0])
    pair = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(length, b, np.uint64)
        p[0] = 1
        pair.append(np.cumprod(p, dtype=np.uint64))
    return pair[0], pair[1]


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of each row's words."""
    data, offsets = utf8(column)
    hashes, places, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = min(at + _SEGMENT, len(data))
        while end < len(data) and _IN_WORD[data[end]]:  # never cut a word
            end += 1
        part = data[at:end]
        inside = _IN_WORD[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end, "right")] - at] = True
        edge[[0, -1]] = True
        first = inside & edge[:-1]
        first[1:] |= inside[1:] & ~inside[:-1]
        last = inside & edge[1:]
        last[:-1] |= inside[:-1] & ~inside[1:]
        start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = powers(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUE[part] * power[: len(part)], out=total[1:])
        hashes.append(mix((total[stop] - total[start]) * inverse[start]))
        places.append(start + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each row's set of five-word shingles as sorted 51-bit hashes, with offsets.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has an empty set. At most ``ROWS`` rows.
    """
    word, at = words(column)
    count = np.diff(at)
    n = max(0, len(word) - SHINGLE_WORDS + 1)
    hashed = np.zeros(n, np.uint64)
    for j in range(SHINGLE_WORDS):
        hashed += word[j : j + n] * _ODD[j + 1]
    row = np.repeat(np.arange(len(count)), np.maximum(0, count - SHINGLE_WORDS + 1))
    step = np.arange(len(row)) - np.repeat(np.cumsum(np.maximum(0, count - SHINGLE_WORDS + 1)) - np.maximum(0, count - SHINGLE_WORDS + 1), np.maximum(0, count - SHINGLE_WORDS + 1))
    hashed = hashed[at[:-1][row] + step]
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    whole = _ODD[10 + count[short]].copy()
    for j in range(SHINGLE_WORDS - 1):
        has = count[short] > j
        whole[has] += word[at[short[has]] + j] * _ODD[j + 1]
    key = (np.concatenate([row, short]).astype(np.uint64) << np.uint64(51)) | (mix(np.concatenate([hashed, whole])) >> np.uint64(13))
    key.sort()
    key = key[np.flatnonzero(np.diff(key, prepend=~key[:1]))]
    return key & np.uint64((1 << 51) - 1), np.searchsorted(key >> np.uint64(51), np.arange(len(count) + 1))


def slices(batch: pa.RecordBatch, rows: int = 2048):
    """A batch in parts of at most ``rows`` rows."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)
