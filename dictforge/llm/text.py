"""Vectorised text scanning for Arrow batches: words, hashes and shingles.

Everything works on the UTF-8 bytes of many texts at once. Texts are taken in
blocks of a few megabytes, so memory does not depend on the batch size; a text is
never cut, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE_BYTES = b" \t\n\x0b\x0c\r"


def byte_class(excluded: bytes | range | list[int]) -> np.ndarray:
    """Table over the 256 byte values: True for all but the excluded ones."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


# Words between white space, and words of letters, digits and non-ASCII characters.
BETWEEN_SPACES = byte_class(SPACE_BYTES)
WORD_CHARACTERS = byte_class([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_blocks(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    everything = np.frombuffer(data or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        chunk = everything[offsets[row]:offsets[end]]
        yield row, _LOWER[chunk] if lower else chunk, offsets[row:end + 1] - offsets[row]
        row = end


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word and, per text, the position of its first word.

    A word is a longest run of bytes that ``table`` accepts within one text.
    """
    inside = table[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    size = 1 << max(20, int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[:len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _powers(_INVERSE, size)[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words within a text, with text numbers.

    A text of fewer words, but not none, is one shingle of all its words.
    """
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    room = first[1:][text] - np.arange(len(hashes))
    whole = (counts[text] < size) & (room == counts[text])
    padded = np.concatenate((hashes, np.zeros(size, dtype=np.uint64)))
    out = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(size):
        part = padded[k:k + len(hashes)] * np.uint64(pow(_BASE, k + 1, 1 << 64))
        out += np.where(room > k, part, np.uint64(0))
    keep = (room >= size) | whole
    return mix(out[keep]), text[keep]
