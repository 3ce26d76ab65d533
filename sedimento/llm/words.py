"""Vectorised words of a batch of texts.

A word is a run of characters other than the separators, which are space and U+0009 to
U+000D unless others are named.  All functions work on the UTF-8 bytes of a whole Arrow column at once, so that no
Python object is made for a word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_LONG_WORD = 48
SPACES = b" \t\n\v\f\r"


@dataclass
class Words:
    """Words of a text column: byte ranges in ``data``, row and 64-bit hash of each, by row and place."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray

    def first(self) -> np.ndarray:
        """For each row the number of its first word, and at the end the number of words."""
        return np.searchsorted(self.row, np.arange(len(self.offsets)))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(texts: pa.Array, lower: bool = False, separators: bytes = SPACES) -> Words:
    """The words of ``texts``; ``lower`` turns A-Z into a-z first.  ``separators`` are ASCII characters."""
    data, offsets = text_bytes(texts)
    if lower:
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        data = table[data]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[filled] = inside[filled]
    ends[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, offsets, start, end, row, byte_hashes(data, start, end))


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each byte range: equal bytes have equal hashes."""
    size = end - start
    out = mixed(size.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    left = np.flatnonzero(size <= _LONG_WORD)
    at, place = start[left], 0
    while len(left):
        out[left] = (out[left] ^ data[at + place]) * np.uint64(0x9FB21C651E98DF25)
        out[left] ^= out[left] >> np.uint64(29)
        place += 1
        more = size[left] > place
        left, at = left[more], at[more]
    for i in np.flatnonzero(size > _LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[start[i] : end[i]].tobytes())
    return mixed(out)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` consecutive values (they may span rows)."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : i + n]) * np.uint64(0x9FB21C651E98DF25)
        out ^= out >> np.uint64(32)
    return out


def within_row(row: np.ndarray, size: int) -> np.ndarray:
    """Which windows of ``size`` words lie in one row."""
    n = max(0, len(row) - size + 1)
    return row[:n] == row[size - 1 : size - 1 + n]


def strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges of ``data`` as a string column."""
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)])
    taken = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)).cast(pa.string())
