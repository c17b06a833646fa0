"""Whole-column text work in numpy: UTF-8 bytes of many texts at once.

Python workers receive Arrow string columns.  These helpers view such a column
as one byte array with row offsets, cut it into pieces of bounded size (a text
is never cut), and find and hash the words of a piece without a Python loop per
row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAD = 8  # zero bytes after the data, so that eight bytes can be read at any position

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Digits, ASCII letters and every byte of a non-ASCII character.
WORD_BYTES = bytes(int(48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122 or c >= 128) for c in range(256))


class Piece(NamedTuple):
    first: int  # row of the column that the piece begins with
    data: np.ndarray  # uint8, with PAD zero bytes at the end
    offsets: np.ndarray  # row i of the piece is data[offsets[i]:offsets[i + 1]]

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def size(self) -> int:
        return int(self.offsets[-1])


def pieces(texts: pa.Array, max_bytes: int, lower: bool = False) -> Iterator[Piece]:
    """Consecutive rows with up to ``max_bytes`` of text together; a longer text comes alone.  Null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    view = memoryview(held) if held is not None else memoryview(b"")
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        raw = bytes(view[offsets[at] : offsets[end]]) + bytes(PAD)
        yield Piece(at, np.frombuffer(raw.translate(LOWER) if lower else raw, np.uint8), offsets[at : end + 1] - offsets[at])
        at = end


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray  # row of the piece each word is in
    bounds: np.ndarray  # words of row i are bounds[i]:bounds[i + 1]


def words(piece: Piece, word_bytes: bytes = WORD_BYTES) -> Words:
    """Maximal runs of word bytes within a row, in order."""
    inside = np.frombuffer(piece.data.tobytes().translate(word_bytes), np.bool_)[: piece.size]
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = piece.offsets[:-1][piece.offsets[:-1] < piece.offsets[1:]]
    before[filled] = False
    after[piece.offsets[1:][piece.offsets[:-1] < piece.offsets[1:]] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    bounds = np.searchsorted(starts, piece.offsets)
    return Words(starts, ends, np.repeat(np.arange(piece.rows), np.diff(bounds)), bounds)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit keys."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit number at every position of padded data."""
    return np.ndarray(len(data) - PAD + 1, "<u8", data, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, never zero."""
    at, left = starts.astype(np.int64), (ends - starts).astype(np.int64)
    view = eight_bytes(data)
    h = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    live = np.flatnonzero(left > 0)
    while len(live):
        n = left[live]
        cut = np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(8) * (8 - np.minimum(n, 8)).astype(np.uint64))
        h[live] = mix(h[live] ^ (view[at[live]] & cut))
        at[live] += 8
        left[live] -= 8
        live = live[n > 8]
    return np.maximum(h, np.uint64(1))


def sums_by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for every row; 0 for an empty one."""
    total = np.concatenate([np.zeros(1, np.result_type(values.dtype, np.int64)), np.cumsum(values, dtype=np.result_type(values.dtype, np.int64))])
    return total[bounds[1:]] - total[bounds[:-1]]
