"""Packing documents into training sequences of a fixed number of tokens.

The number of sequences is minimised over the whole corpus at once. Only the count
of pieces per length matters for that, at most one number per possible length, so
the search runs on the driver in bounded memory while tokenizing, numbering and
placing the pieces stay distributed.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dictforge.llm.storage import corpus_table, stored
from dictforge.llm.tokenizing import ID, byte_level_encoder, tokenizer_file

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def fewest_bins(counts: np.ndarray, capacity: int) -> int:
    """Lower bound on bins for ``counts[length]`` items of each length: items over
    half the capacity never share a bin, and smaller ones must fit the room left."""
    sizes = np.arange(capacity + 1)
    total, number = np.cumsum(counts * sizes), np.cumsum(counts)
    half = capacity // 2
    small = np.arange(half + 1)  # ignore items shorter than this, for each choice
    large = number[capacity] - number[half]
    paired = number[capacity - small] - number[half]
    room = paired * capacity - (total[capacity - small] - total[half])
    rest = total[half] - np.where(small > 0, total[small - 1], 0)
    return int(large + np.max(np.maximum(0, -((room - rest) // capacity))))


def fillings(room: int, counts: np.ndarray) -> Iterator[tuple[int, ...] | None]:
    """All undominated ways to fill ``room``, least waste first.

    A filling is dominated if a piece left out can take the place of some of its pieces
    and uses more of the room, or as much with fewer pieces. Lengths are decided from
    the longest down. A piece that can replace others is longer than they are, so a
    choice is given up as soon as it is dominated; each of these yields None, so that
    the caller can limit the work. The first result is always a filling.
    """
    lengths = [int(x) for x in np.flatnonzero(counts[:room + 1])]
    present = sum(1 << length for length in lengths)
    # Bit n of ``reach[i]``: some pieces of the i shortest lengths add up to n.
    reach, fits = [1], (1 << room + 1) - 1
    for length in lengths:
        sums, number, step = reach[-1], min(int(counts[length]), room // length), 1
        while number:
            step = min(step, number)
            sums |= sums << step * length & fits
            number, step = number - step, 2 * step
        reach.append(sums)

    # Two pieces go before more where they waste as little: short pieces are worth
    # keeping, since they fill what later bins have left.
    most = reach[-1].bit_length() - 1
    pair = next(((most - short, short) for short in range(1, most // 2 + 1)
                 if counts[short] and counts[most - short] > (2 * short == most)), None) if not counts[most] else None
    if pair:
        yield pair
    for waste in range(room + 1):
        if not reach[-1] >> room - waste & 1:
            continue
        # Lengths to decide, room to fill, pieces; as bits: lengths left out, sums of
        # any of the pieces, sums of two or more.
        stack = [(len(lengths), room - waste, (), 0, 1, 0)]
        while stack:
            i, left, filling, out, sums, several = stack.pop()
            fitting = bisect_right(lengths, left, 0, i)
            if fitting < i:  # longer ones are left out
                out |= present >> left + 1 << left + 1 & (1 << lengths[i - 1] + 1) - 1
                i = fitting
            replaced = several
            for more in range(1, waste + 1):
                replaced |= sums << more
            if out & replaced:
                yield None
            elif not left:
                if filling != pair:
                    yield filling
            else:
                length = lengths[i - 1]
                number = int(counts[length])
                for uses in range(min(number, left // length) + 1):  # the last is tried first
                    if uses:
                        several |= (sums & ~1) << length
                        sums |= sums << length
                    if reach[i - 1] >> left - uses * length & 1:
                        stack.append((i - 1, left - uses * length, filling + (length,) * uses,
                                      out | (uses < number) << length, sums, several))


def choices(counts: np.ndarray, capacity: int) -> Iterator[tuple[int, tuple[int, ...]] | None]:
    """(times, lengths) patterns for the longest piece, each as often as the counts
    allow and then once; None for each choice that ``fillings`` gives up."""
    longest, rest = int(np.flatnonzero(counts)[-1]), counts.copy()
    rest[longest] -= 1
    for filling in fillings(capacity - longest, rest):
        if filling is None:
            yield None
            continue
        lengths = (longest, *filling)
        most = min((int(rest[length]) + (length == longest)) // lengths.count(length) for length in set(lengths))
        yield most, lengths
        if most > 1:
            yield 1, lengths


def complete_bins(counts: np.ndarray, capacity: int, max_nodes: int = 5_000) -> list[tuple[int, tuple[int, ...]]]:
    """Bin completion: (times, lengths) patterns that hold all pieces in few bins.

    Depth-first branch and bound: the largest remaining piece is completed by each
    undominated filling in turn, best fit first, repeated as often as the counts allow
    or used once. A branch ends when its lower bound reaches the best solution so far.
    The search stops at the lower bound, or after ``max_nodes`` steps with the best
    solution found; every solution holds all pieces. Short of that limit, no packing
    has fewer bins.
    """
    left = counts.astype(np.int64).copy()
    goal, best, answer = fewest_bins(left, capacity), None, []
    path: list[tuple[int, tuple[int, ...]]] = []
    stack: list[Iterator] = []
    used = nodes = 0
    descend = True
    while True:
        if descend:
            if not left.any():
                if best is None or used < best:
                    best, answer = used, list(path)
                descend = False
            elif best is not None and used + fewest_bins(left, capacity) >= best:
                descend = False
            else:
                stack.append(choices(left, capacity))
        if best is not None and (best <= goal or nodes >= max_nodes):
            return answer
        if not descend:
            if not path:
                return answer
            times, lengths = path.pop()
            used -= times
            for length in lengths:
                left[length] += times
        option = next(stack[-1], ())
        while option is None and nodes < max_nodes:
            nodes += 1
            option = next(stack[-1], ())
        if option is None:
            return answer
        if not option:
            stack.pop()
            if not stack:
                return answer
            descend = False
            continue
        nodes += 1
        times, lengths = option
        for length in lengths:
            left[length] -= times
        used += times
        path.append(option)
        descend = True


def slots(patterns: list[tuple[int, tuple[int, ...]]], capacity: int) -> dict[str, np.ndarray]:
    """Where the n-th piece of each length goes, as runs over the pieces ordered by
    length: first piece of the run, its sequence number and its place there."""
    runs, sequence = [], 0
    for times, lengths in patterns:
        offset = 0
        for length in lengths:
            runs.append((length, sequence, offset, times))
            offset += length
        sequence += times
    runs.sort()
    length, first_sequence, offset, times = (np.array(x, dtype=np.int64) for x in zip(*runs)) if runs \
        else (np.zeros(0, dtype=np.int64),) * 4
    start = np.cumsum(times) - times
    return {"start": start, "sequence": first_sequence, "offset": offset,
            "base": start[np.minimum(np.searchsorted(length, np.arange(capacity + 1)),
                                     max(0, len(start) - 1))] if runs else np.zeros(capacity + 1, dtype=np.int64)}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``; only the first
    piece of a document may be shorter than that."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(shared.value)
        end = np.array([end_id], ID).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encode(text.as_py() or "") + end, ID)
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id, piece, a, b - a, zlib.crc32(ids[a:b]))
                         for piece, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [()] * 5, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer``
    is the content of a byte-level BPE tokenizer file. Each document ends with
    ``end_id``. Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. A null or empty text is its end token alone; repeated
    rows are packed once each; a null doc_id stays null; no rows give no pieces.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id)
                    .withColumn("part", F.spark_partition_id()), "pieces")
    # Number the pieces of each length: within a part, after those of earlier parts.
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = pieces.withColumn("row", F.row_number().over(within)).join(before, ["length", "part"]) \
        .select("doc_id", "piece", "start", "length", "ids_crc32",
                (F.col("before") + F.col("row") - 1).alias("rank"))

    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row per length
        counts[row.length] = row.n
    plan = slots(complete_bins(counts, capacity), capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            position = plan["base"][length] + rank
            run = np.searchsorted(plan["start"], position, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(plan["sequence"][run] + position - plan["start"][run]),
                 pa.array(plan["offset"][run])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, PIECES + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in as few sequences of 1,024 tokens as possible."""
    return pack_documents(corpus_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
