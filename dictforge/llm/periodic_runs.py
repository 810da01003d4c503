"""Periodic runs: stretches of words that repeat over and over.

A run is a stretch whose words equal those ``period`` places further on, at least twice
over, and that no neighbouring word continues. Runs are found scale by scale. At each
power of two, hashes select positions that depend only on the words around them (a
string synchronising set), so two copies of a passage hold the same positions. Two
selected positions with equal surroundings propose their distance as a period, and the
stretch is extended both ways from there.

Such sets leave out regions of a much smaller period. Short periods are therefore found
by comparing words directly, and the regions known from smaller scales supply what the
sets leave out: a larger period may join two neighbouring regions that repeat the same
words with a slip between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dictforge.llm.text import BETWEEN_SPACES, mix, text_blocks, word_hashes

MIN_WORDS = 12
SHORT_PERIOD = 5  # the longest period that is found by direct comparison
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_LEFT = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


class _Words:
    """Words of many texts with names for every stretch of a power of two of them: equal
    names, equal words. Takes 8 bytes a word and power."""

    def __init__(self, words: np.ndarray, longest: int):
        self.names = [words]
        while 2 << len(self.names) - 1 <= min(longest, len(words)):
            last, half = self.names[-1], 1 << len(self.names) - 1
            self.names.append(mix(last[:-half] * _LEFT + mix(last[half:])))

    def extended(self, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words agree from two places on, and how many before them."""
        ahead, behind = np.zeros_like(one), np.zeros_like(one)
        for power in range(len(self.names) - 1, -1, -1):
            names, size = self.names[power], 1 << power
            room = np.flatnonzero(two + ahead < len(names))
            same = room[names[one[room] + ahead[room]] == names[two[room] + ahead[room]]]
            ahead[same] += size
            room = np.flatnonzero(one - behind >= size)
            same = room[names[one[room] - behind[room] - size] == names[two[room] - behind[room] - size]]
            behind[same] += size
        return ahead, behind


def _distinct(runs: np.ndarray) -> np.ndarray:
    """One row (start, end, period) for each stretch: that of its least period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _repeats(words: np.ndarray, period: int) -> np.ndarray:
    """Stretches of a short period, by comparing all words ``period`` apart."""
    same = np.zeros(max(0, len(words) - period) + 2, dtype=np.int8)
    same[1:-1] = words[:-period] == words[period:] if len(words) > period else 0
    edges = np.flatnonzero(np.diff(same))
    start, end = edges[::2], edges[1::2] + period
    keep = end - start >= min(MIN_WORDS, 4 * period)  # what larger scales must know of, or what counts itself
    return np.stack((start[keep], end[keep], np.full(keep.sum(), period)), axis=1)


def _from(words: _Words, one: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """The stretches in which the words at ``one`` come again ``distance`` places on."""
    ahead, behind = words.extended(one, one + distance)
    runs = np.stack((one - behind, one + distance + ahead, distance), axis=1)
    return _distinct(runs[runs[:, 1] - runs[:, 0] >= 2 * distance])


def _selected(words: _Words, power: int, runs: np.ndarray) -> np.ndarray:
    """Positions that only depend on the next two stretches of ``2**power`` words: where
    one of the two stretches bounding them has the least name of all between, those of
    a period below a third of their length left out."""
    size, names = 1 << power, words.names[power]
    low = runs[(3 * runs[:, 2] <= size) & (runs[:, 1] - runs[:, 0] >= size)]
    if len(low):
        change = np.zeros(len(names) + 1, dtype=np.int64)
        np.add.at(change, low[:, 0], 1)
        np.add.at(change, low[:, 1] - size + 1, -1)
        names = np.where(np.cumsum(change[:-1]) > 0, _NONE, names)
    least = names
    for step in range(power):
        least = np.minimum(least[:-(1 << step)], least[1 << step:])
    first, second = names[:-size], names[size:]
    least = np.minimum(least[:-1], second)
    return np.flatnonzero(((first == least) | (second == least)) & (least != _NONE))


def _across_slips(words: _Words, runs: np.ndarray) -> np.ndarray:
    """Runs whose both halves repeat the same few words, with a slip between them."""
    low = runs[runs[:, 1] - runs[:, 0] >= 9 * runs[:, 2]]
    low = low[np.lexsort((low[:, 0], low[:, 2]))]
    one, two = low[:-1], low[1:]
    found = [np.zeros((0, 3), dtype=np.int64)]
    for (start, end, period), (next_start, next_end, _) in zip(*(x[(one[:, 2] == two[:, 2]) & (two[:, 0] <= one[:, 1])]
                                                                 for x in (one, two))):
        places = np.arange(start, start + period)
        ahead, _ = words.extended(places, np.full(period, next_start))
        slip = (next_start - places[ahead >= period]) % period
        longest = min(end - start, next_end - next_start, (next_end - start) // 2)
        for first in slip[:1]:
            distance = np.arange(first + period, longest + 1, period)
            found.append(_from(words, np.maximum(start, next_start - distance), distance))
    return np.concatenate(found)


def find_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of texts given by word hashes and the position of each text's first word.

    Returns the text number of each run, and rows of start (word number in its text),
    length and period, in order of text, start and period.
    """
    counts = np.diff(first)
    texts = len(counts)
    # A word that occurs once after each text keeps runs from crossing into the next.
    joined = np.insert(hashes, first[1:], mix(np.arange(1, texts + 1, dtype=np.uint64) * _LEFT))
    longest = int(counts.max(initial=0))
    runs = np.zeros((0, 3), dtype=np.int64)
    if longest >= MIN_WORDS:
        runs = _distinct(np.concatenate([_repeats(joined, period) for period in range(1, SHORT_PERIOD + 1)]))
        words, power = _Words(joined, longest), 1
        while 6 << power <= longest:
            at, size = _selected(words, power, runs), 1 << power
            around = words.names[power + 1][at]
            found, step = [runs], 1
            while step < len(at):
                distance = at[step:] - at[:-step]
                near = distance < 6 * size
                if not near.any():
                    break
                same = np.flatnonzero((around[step:] == around[:-step]) & near & (distance >= 3 * size))
                if len(same):
                    found.append(_from(words, at[same], distance[same]))
                step += 1
            runs = _distinct(np.concatenate(found))
            power += 1
        runs = _distinct(np.concatenate((runs, _across_slips(words, runs))))
        runs = runs[runs[:, 1] - runs[:, 0] >= MIN_WORDS]
    begins = first[:-1] + np.arange(texts)
    text = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs = np.stack((runs[:, 0] - begins[text], runs[:, 1] - runs[:, 0], runs[:, 2]), axis=1)
    order = np.lexsort((runs[:, 2], runs[:, 0], text))
    return text[order], runs[order]


def without_repeats(text: bytes, runs: np.ndarray) -> bytes:
    """The words of ``text`` joined by one space, of each run only its first period."""
    words = text.split()
    if len(runs):
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, all periodic runs of at least 12 words of the whole ``text``
    in order of start and period, and ``collapsed``, the text without the repeats.

    Words are what stands between white space, and are numbered from 0. A word is left
    out of ``collapsed`` if any run holds it after its first period. A null or empty text
    has no runs and an empty ``collapsed``. Columns of these names are replaced; other
    columns, except ``text``, pass through.
    """
    others = [c for c in docs.columns if c not in ("text", "runs", "collapsed")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(batch.num_columns - 1)):
                text, runs = find_runs(*word_hashes(data, offsets, BETWEEN_SPACES))
                ends, raw = np.searchsorted(text, np.arange(len(offsets))), data.tobytes()
                collapsed = [without_repeats(raw[a:b], runs[c:d])
                             for a, b, c, d in zip(offsets, offsets[1:], ends, ends[1:])]
                fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, len(collapsed)) for c in batch.columns[:-1]),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], names=[*others, "runs", "collapsed"])

    wanted = docs.select(*[F.col(f"`{c}`") for c in others], F.col("text").cast("string"))
    schema = wanted.drop("text").schema.add("runs", T.DataType.fromDDL(RUNS)).add("collapsed", "string")
    return wanted.mapInArrow(find, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its longest run (of equally long ones the first,
    then that of the least period) with its exponent in thousandths, and digests of all
    its runs and of its text without the repeats."""
    found = periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n"))), "")
    return found.withColumn("_l", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_l.col2")).alias("start"),
        F.col("_l.length"), (-F.col("_l.col3")).alias("period"),
        F.expr("1000 * _l.length div -_l.col3").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
