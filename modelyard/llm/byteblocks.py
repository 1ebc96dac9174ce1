"""Array views of text columns: many texts are handled per numpy call.

A text column of an Arrow batch is cut into blocks of a quarter of a megabyte.  Each block
is one array of UTF-8 bytes with the offset at which every row starts, so hashing
and splitting run over all rows of the block at once.  Memory stays bounded by the
block size, or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

# Space, tab, line feed, vertical tab, form feed and carriage return.
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range (two multiply-shift steps)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Block:
    """Rows ``first`` to ``first + rows`` of a batch; row i's bytes are data[starts[i]:starts[i + 1]]."""

    first: int
    starts: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.starts) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of whole rows of a string column; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(at, at[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, at[first:last + 1] - at[first], raw[at[first]:at[last]])
        first = last


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_CACHED: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_CACHED.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        up, down = _powers(_MULTIPLIER, size), _powers(_INVERSE, size)
        if n > 16 * BLOCK_BYTES:  # one very long text: not worth keeping
            return up, down
        _CACHED.update(up=up, down=down)
    return _CACHED["up"], _CACHED["down"]


def range_hashes(codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of every byte range; equal bytes give equal hashes wherever they stand.

    ``codes`` holds a 64-bit code per byte.  Ranges are hashed by differences of one
    running sum of codes times powers of an odd number, shifted back by its inverse.
    """
    up, down = _power_tables(len(codes) + 1)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))


def word_ranges(block: Block, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end byte of each word, and each row's first word (one more entry closes the last row).

    ``is_word`` tells for each of the 256 byte values whether it belongs to words.
    """
    inside = is_word[block.data]
    n = len(inside)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(block.rows + 1, dtype=np.int64)
    before = np.empty(n, dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    cuts = block.starts[1:-1]
    cuts = cuts[cuts < n]
    before[cuts] = False
    begin = np.flatnonzero(inside & ~before)
    after = np.empty(n, dtype=bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return begin, end, np.searchsorted(begin, block.starts)
