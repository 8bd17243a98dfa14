"""Words and word n-grams of many texts at once, as NumPy arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: A text is hashed in one piece together with its neighbours, up to about so many bytes.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15

_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint64) + np.isin(np.arange(256), np.arange(65, 91)) * np.uint64(32) + np.uint64(1)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """The splitmix64 finaliser."""
    x = x + np.uint64(salt)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, dtype=np.uint64))
    return both[0], both[1]


def blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Splits a text column into (first row, byte offsets, bytes); whole texts, null as empty."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        yield at, offsets[at : to + 1] - offsets[at], raw[offsets[at] : offsets[to]]
        at = to


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the blank-separated words, A-Z lower-cased, and where each text's words begin."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after[-1], after[:-1] = False, inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``size``-word shingles as sorted hashes.

    A text of fewer words has its whole sequence as its one shingle; one without words has none."""
    for _, offsets, data in blocks(column):
        words, first = word_hashes(offsets, data)
        total = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for j in range(size):
            total += mix(words[j : j + len(total)], j + 1)
        grams = mix(total)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                own = np.sort(grams[a : b - size + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                short = sum(int(mix(words[a + j : a + j + 1], j + 1)[0]) for j in range(b - a))
                yield mix(np.array([short % (1 << 64)], np.uint64), b - a)
            else:
                yield words[:0]
