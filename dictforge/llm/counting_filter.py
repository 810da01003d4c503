"""Counting quotient filters of word sequences: compact, lossless and mergeable counters.

A sequence of 64-bit word ids is permuted invertibly, so that its first number is evenly
spread whatever the words are. The leading bits of that number, the quotient, are not
stored but follow from an entry's place; the remainder is stored in full, so the ids can
be recovered and no two sequences share a counter. Filters are sorted by quotient, cut
into ranges and merged range by range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from dictforge.llm.text import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def permuted(ids: np.ndarray) -> np.ndarray:
    """Rows of word ids, one row per place in the sequence, evenly spread by their first."""
    out = ids.copy()
    for i in range(1, len(out)):
        out[i] ^= mix(out[i - 1] + _STEP)
    out[0] ^= mix(out[-1] * _STEP) if len(out) > 1 else np.uint64(0)
    return out


def recovered(numbers: np.ndarray) -> np.ndarray:
    """The word ids that ``permuted`` turned into ``numbers``."""
    out = numbers.copy()
    out[0] ^= mix(out[-1] * _STEP) if len(out) > 1 else np.uint64(0)
    for i in range(len(out) - 1, 0, -1):
        out[i] ^= mix(out[i - 1] + _STEP)
    return out


def summed(numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``numbers`` in order, with the sums of their counts."""
    order = np.argsort(numbers[0], kind="stable")
    numbers = numbers[:, order]
    same_first = numbers[0, 1:] == numbers[0, :-1]
    same = same_first & (numbers[1:, 1:] == numbers[1:, :-1]).all(axis=0)
    if (same_first & ~same).any():  # two sequences with the same first number
        again = np.lexsort(numbers[::-1])
        order, numbers = order[again], numbers[:, again]
        same = (numbers[:, 1:] == numbers[:, :-1]).all(axis=0)
    starts = np.flatnonzero(np.concatenate(([True], ~same))) if len(order) else np.zeros(0, np.int64)
    return numbers[:, starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


def pack(numbers: np.ndarray, counts: np.ndarray, range_bits: int) -> bytes:
    """A filter of distinct, ordered columns that share their first ``range_bits`` bits.

    Places take one bit for each entry and each of the ``2**bits`` quotients; counters
    take a byte, and eight more from 255 on.
    """
    size = numbers.shape[1]
    bits = max(1, size - 1).bit_length()
    kept = 64 - range_bits - bits
    quotient = (numbers[0] >> np.uint64(kept)) & np.uint64((1 << bits) - 1)
    places = np.zeros(size + (1 << bits), dtype=bool)
    places[quotient.astype(np.int64) + np.arange(size)] = True
    rest = np.ascontiguousarray(numbers[0]).view(np.uint8).reshape(size, 8)[:, :-(-kept // 8)]
    return b"".join((np.array([size, bits], "<u4").tobytes(), np.packbits(places).tobytes(), rest.tobytes(),
                     numbers[1:].tobytes(), np.minimum(counts, 255).astype(np.uint8).tobytes(),
                     counts[counts >= 255].astype("<i8").tobytes()))


def unpack(packed: bytes, words: int, range_number: int, range_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The columns and counts of a filter."""
    size, bits = (int(x) for x in np.frombuffer(packed, "<u4", 2))
    kept, at = 64 - range_bits - bits, 8

    def take(dtype: str, number: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(packed, dtype, number, at)
        at += part.nbytes
        return part

    places = np.unpackbits(take("u1", -(-(size + (1 << bits)) // 8)), count=size + (1 << bits))
    quotient = (np.flatnonzero(places) - np.arange(size)).astype(np.uint64)
    width = -(-kept // 8)
    rest = np.zeros((size, 8), dtype=np.uint8)
    rest[:, :width] = take("u1", size * width).reshape(size, width)
    first = rest.view("<u8").reshape(size) & np.uint64((1 << kept) - 1) | quotient << np.uint64(kept)
    if range_bits:
        first |= np.uint64(range_number << 64 - range_bits)
    numbers = np.concatenate((first[None, :], take("<u8", size * (words - 1)).reshape(words - 1, size)))
    counts = take("u1", size).astype(np.int64)
    counts[counts == 255] = take("<i8", int((counts == 255).sum()))
    return numbers, counts


class Counter:
    """Counts sequences of ``words`` word ids and hands them out as filters by range.

    Holds at most about ``limit`` sequences, and as many new ones.
    """

    def __init__(self, words: int, range_bits: int, limit: int = 2_000_000):
        self.words, self.range_bits, self.limit = words, range_bits, limit
        self.new: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0
        self.numbers, self.counts = np.zeros((words, 0), np.uint64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, counts: np.ndarray | None = None) -> Iterator[tuple[int, bytes]]:
        self.new.append((permuted(ids), np.ones(ids.shape[1], np.int64) if counts is None else counts))
        self.waiting += ids.shape[1]
        if self.waiting >= self.limit:
            self._merge()
            if len(self.counts) >= self.limit:
                yield from self.filters()

    def _merge(self) -> None:
        parts = [(self.numbers, self.counts), *self.new]
        self.new, self.waiting = [], 0
        self.numbers, self.counts = summed(np.concatenate([n for n, _ in parts], axis=1), np.concatenate([c for _, c in parts]))

    def filters(self) -> Iterator[tuple[int, bytes]]:
        """(range, filter) of everything counted since the last call."""
        self._merge()
        numbers, counts = self.numbers, self.counts
        self.numbers, self.counts = numbers[:, :0], counts[:0]
        if len(counts):
            ranges = (numbers[0] >> np.uint64(64 - self.range_bits)).astype(np.int64)
            starts = np.flatnonzero(np.diff(ranges, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(ranges)]):
                yield int(ranges[start]), pack(numbers[:, start:end], counts[start:end], self.range_bits)
