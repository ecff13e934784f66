"""Arrow text columns as numpy arrays: words, rolling hashes and sliding minima.

The functions here run inside tasks, on one block of whole texts at a time. A block holds
about a megabyte of text (one longer text is a block of its own), so memory stays flat
whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Words are separated by the space and by the control characters tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass(frozen=True)
class Block:
    """Rows ``first`` to ``last`` of a batch: their UTF-8 bytes and where each text begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def row_of(self, starts: np.ndarray) -> np.ndarray:
        """The row within the block that holds each byte position."""
        return np.searchsorted(self.offsets, starts, side="right") - 1

    def texts(self) -> Iterator[bytes]:
        raw = self.data.tobytes()
        for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            yield raw[a:b]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a string or binary column in blocks; NULL counts as an empty text."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, at, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield Block(first, last, raw[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A 64-bit rolling hash of each run ``values[start:end]``; equal runs get equal hashes."""
    size = 1 << max(10, int(len(values)).bit_length())
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, size)[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(pow(base, -1, 1 << 64), size)[starts])


def word_spans(block: Block, gap: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end byte of every word; ``gap`` marks the bytes that separate words."""
    solid = ~gap[block.data]
    n = len(solid)
    cut = np.zeros(n + 1, bool)
    cut[block.offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | cut[1:n]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | cut[1:n]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(block: Block, gap: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the block, and the row within the block that it belongs to."""
    starts, ends = word_spans(block, gap)
    return run_hashes(BYTE_VALUES[block.data], starts, ends, BYTE_BASE), block.row_of(starts)


def first_of_row(rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Index of the first element of each row, for sorted row numbers."""
    return np.searchsorted(rows, np.arange(n_rows))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    have, out = 1, values
    while 2 * have <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    rest = width - have
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def later_than_first(keys: list[np.ndarray], docs: np.ndarray) -> np.ndarray:
    """True where a smaller document id has the same keys."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
    heads = np.flatnonzero(new)
    later = np.zeros(len(order), bool)
    if len(order):
        least = np.repeat(np.minimum.reduceat(docs[order], heads), np.diff(np.append(heads, len(order))))
        later[order] = docs[order] > least
    return later


def packed(values: np.ndarray) -> bytes:
    """An array for a shuffle, all first bytes before all second bytes and so on, so that the
    many high zero bytes of small numbers compress to nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(raw: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()
