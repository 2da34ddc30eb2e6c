"""Vectorised word hashing over Arrow text columns.

A text column is one buffer of UTF-8 bytes, so words of thousands of documents are found and
hashed together with a few numpy passes. Work proceeds in pieces of whole documents of a few
megabytes, so memory follows the piece (or the longest single document), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2_000_000
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of a piece of documents: `hashes`, byte `starts` and `ends`, and `bounds`, where
    document i owns the words bounds[i]:bounds[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Piece(NamedTuple):
    """Whole documents first:last of a column, as one byte array and its offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and document offsets; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    n = len(column)
    if n == 0 or column.buffers()[1] is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array | pa.ChunkedArray, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """Split a text column into runs of whole documents of about `size` bytes."""
    data, offsets = text_bytes(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield Piece(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@lru_cache(maxsize=8)
def _byte_table(separators: bytes) -> np.ndarray:
    """A 64-bit code for each byte: 0 for separators, the same for A-Z as for a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to n."""
    if len(_powers["up"]) < n:
        size = max(n, PIECE_BYTES + 1)
        for key, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def find_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE) -> Words:
    """Words are maximal runs of bytes other than `separators` within one document; their
    64-bit hashes ignore the case of A-Z. Words that differ share a hash with a chance of about
    2**-60 a pair."""
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    codes = _byte_table(separators)[data]
    inside = np.zeros(n + 1, bool)
    inside[:n] = codes != 0
    change = np.empty(n + 1, bool)
    change[0] = inside[0]
    np.not_equal(inside[1:], inside[:-1], out=change[1:])
    edges = np.flatnonzero(change)
    starts, ends = edges[0::2], edges[1::2]
    # A word may not run across the border between two documents.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < n)])
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    if len(cuts):
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    if len(starts) == 0:
        return Words(np.zeros(0, np.uint64), starts, ends, np.zeros(len(offsets), np.int64))
    up, down = _powers_to(n)
    codes *= up
    hashes = mix(np.add.reduceat(codes, starts) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` consecutive words (callers drop runs that cross documents)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= np.uint64(0x9FB21C651E98DF25)
        out += hashes[k:k + n]
    return mix(out)


def hash_ids(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed 64-bit integers that Spark stores."""
    return values.view(np.int64)


@lru_cache(maxsize=1)
def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint64)
    table[65:91] += np.uint64(32)
    return table


def prefix_hashes(data: np.ndarray, words: Words, length: int) -> np.ndarray:
    """Hash of each word's first `length` bytes (at most 8), without the case of A-Z."""
    packed = np.zeros(len(words.starts), np.uint64)
    last = max(len(data) - 1, 0)
    for k in range(length):
        at = words.starts + k
        byte = _lower()[data[np.minimum(at, last)]]
        packed = (packed << np.uint64(8)) | np.where(at < words.ends, byte, np.uint64(0))
    return mix(packed + np.uint64(length))
