"""Near-duplicate documents by weighted MinHash.

A text is the multiset of its runs of five words. Its signature comes from Poisson
processes over the weight of each run, split at powers of two, so that two signatures
agree in a position with the probability of the weighted Jaccard similarity. Texts
that agree in a whole band of positions, and in enough positions overall, are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dictforge.llm.components import connected_components
from dictforge.llm.storage import corpus_table, probable_matches, stored
from dictforge.llm.text import BETWEEN_SPACES, BLOCK_BYTES, mix, shingles, text_blocks, word_hashes

WORDS = 5
BANDS, ROWS = 25, 5  # texts of similarity 0.8 meet in a band with probability 0.9999
SIZE = 2 * BANDS * ROWS  # the rest of the positions only sharpens the estimate
BLOCK_TEXTS, BLOCK_RUNS = 256, 1 << 20  # texts around an original in a block, and the runs in which they differ from it
_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of words of every text: text number, hash and count."""
    hashes, first = word_hashes(data, offsets, BETWEEN_SPACES)
    runs, text = shingles(hashes, first, WORDS)
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.flatnonzero(np.concatenate(([True], (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])))) \
        if len(runs) else np.zeros(0, dtype=np.int64)
    return text[new], runs[new], np.diff(np.append(new, len(runs)))


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash: for each text, the earliest point of all its elements' processes in
    each of ``SIZE`` positions; infinite for a text without elements.

    The weight axis of an element is cut into [0, 1), [1, 2), [2, 4), [4, 8) and so
    on, each with a process of its own length as rate. A point falls on a position and
    on a place within the interval, and counts if that place is below the weight. So
    a weight costs as many processes as it has binary digits. Points are made in order
    of time, only up to the time by which all positions of a text should be taken;
    texts for which that was too early start again with twice the time.
    """
    levels = np.maximum(1, np.ceil(np.log2(weight)).astype(np.int64) + 1)
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    text, element, weight = (np.repeat(x, levels) for x in (text, element, weight))
    low = np.where(level > 0, np.int64(1) << np.maximum(level - 1, 0), 0)
    length = np.maximum(low, 1)
    seed = mix(element + _STEP * level.astype(np.uint64))

    total = np.bincount(text, weights=np.minimum(weight - low, length), minlength=texts)
    out = np.full(texts * SIZE, np.inf)
    limit = np.where(total > 0, SIZE * (np.log(SIZE) + 4) / np.maximum(total, 1), 0)
    active = np.arange(len(text))
    while len(active):
        time, at, ahead = np.zeros(len(active)), 0, 1
        running = active
        while len(running):
            # The next points of each process, as many as it seems to need.
            number = np.arange(at + 1, at + ahead + 1, dtype=np.uint64)
            h = mix(seed[running][:, None] + _STEP * number[None, :])
            times = time[:, None] + np.cumsum(-np.log(_uniform(h)) / length[running][:, None], axis=1)
            process, column = np.nonzero(times <= limit[text[running]][:, None])
            place = mix(h[process, column])
            owner = running[process]
            inside = low[owner] + (_uniform(mix(place)) * length[owner]).astype(np.int64) < weight[owner]
            position = text[owner] * SIZE + (place % np.uint64(SIZE)).astype(np.int64)
            np.minimum.at(out, position[inside], times[process, column][inside])
            go_on = times[:, -1] <= limit[text[running]]
            running, time = running[go_on], times[go_on, -1]
            at, ahead = at + ahead, min(64, ahead * 2 if at > 1 else 1)
        unfinished = np.isinf(out.reshape(texts, SIZE)).any(axis=1) & (total > 0)
        limit *= 2
        active = active[unfinished[text[active]]]
        out.reshape(texts, SIZE)[unfinished] = np.inf
    return out.reshape(texts, SIZE)


def band_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every text a hash per band, a byte per position, and whether it has words."""
    texts = len(offsets) - 1
    found = signatures(*weighted_shingles(data, offsets), texts).view(np.uint64)
    filled = ~np.isinf(found[:, 0].view(np.float64))
    short = (mix(found) & np.uint64(255)).astype(np.uint8)
    found = found[:, :BANDS * ROWS].reshape(texts, BANDS, ROWS)
    h = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (texts, BANDS))
    for row in range(ROWS):
        h = mix(h * _STEP + found[:, :, row])
    return h.view(np.int64), short, filled


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(2)):
            bands, short, filled = band_hashes(data, offsets)
            ends = np.concatenate(([0], np.cumsum(np.where(filled, BANDS, 0))))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands[filled].reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(row, len(filled)) for c in batch.columns[:2]), lists,
                 pa.array([x.tobytes() for x in short], pa.binary())], names=["doc_id", "key", "bands", "signature"])


def _least_agreement(threshold: float) -> float:
    """Positions in which signatures of similar texts agree, but for one pair in 30,000."""
    return SIZE * threshold - 4 * (SIZE * threshold * (1 - threshold)) ** 0.5


def _promising(threshold: float):
    """Keep pairs whose signatures agree as often as similar texts' do."""
    least = _least_agreement(threshold)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, SIZE) for i in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((one == two).sum(axis=1) >= least))

    return keep


def _of_pairs(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct runs of words of both texts of each pair, a few megabytes of text at a
    time: the pairs, and for each run its pair, whether it is of the first text, its hash
    and its count."""
    size = np.add(*(pc.binary_length(batch.column(i)).to_numpy(zero_copy_only=False).astype(np.int64) for i in (2, 3)))
    block = np.cumsum(size) // BLOCK_BYTES
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(block)]):
        part = batch.slice(start, end - start)
        yield part, *(np.concatenate(x) for x in zip(*(
            (row + text, np.full(len(text), side == 2), runs, counts)
            for side in (2, 3) for row, data, offsets in text_blocks(part.column(side))
            for text, runs, counts in [weighted_shingles(data, offsets)])))


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What distinguishes the first text of each pair from the second: the runs that it
    has more or less often, with the difference; and the number of runs of both."""
    for batch in batches:
        for part, pair, is_first, run, count in _of_pairs(batch):
            order = np.lexsort((run, pair))
            pair, run, is_first, count = pair[order], run[order], is_first[order], count[order]
            new = np.flatnonzero(np.concatenate(([True], (run[1:] != run[:-1]) | (pair[1:] != pair[:-1]))))
            more = np.add.reduceat(np.where(is_first, count, -count), new)
            pair_of, run = pair[new][more != 0], run[new][more != 0]
            ends = pa.array(np.searchsorted(pair_of, np.arange(len(part) + 1)), pa.int32())
            totals = [np.bincount(pair[side], weights=count[side], minlength=len(part)).astype(np.int64)
                      for side in (is_first, ~is_first)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:2], *map(pa.array, totals), pa.ListArray.from_arrays(ends, pa.array(run.view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(more[more != 0].astype(np.int32)))],
                names=["key", "original", "total", "original_total", "runs", "more"])


DIFFERENCES = "key long, original long, total long, original_total long, runs array<long>, more array<int>"


def _joining_links(threshold: float):
    """Links between texts of different groups among those of each row and, where the row
    holds two blocks, of different blocks. Groups are joined as links are found, so there
    are fewer links than texts.

    All texts of a row are given by their differences from the same original. Two texts
    have in common what the original has, and for each run the lesser of their
    differences, which is never above zero for a run that only one of them changes.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in batch.column(0):
                key, group, block, total, original_total, runs, more = texts.values.flatten()
                key, block, total, original_total = (x.to_numpy() for x in (key, block, total, original_total))
                group = np.unique(group.to_numpy(), return_inverse=True)[1]
                text = np.repeat(np.arange(len(key)), runs.value_lengths().to_numpy())
                distinct, run = np.unique(runs.flatten().to_numpy(), return_inverse=True)
                more = more.flatten().to_numpy().astype(np.int64)
                less = np.minimum(more, 0)
                lost = np.bincount(text, weights=less, minlength=len(key))
                inner, mine, found = block.min() == block.max(), np.zeros(len(distinct), np.int64), []
                for i in range(len(key) - 1):
                    other = i + 1 + np.flatnonzero((group[i + 1:] != group[i]) & (inner | (block[i + 1:] != block[i])))
                    if not len(other):
                        continue
                    own = slice(*np.searchsorted(text, (i, i + 1)))
                    mine[run[own]] = more[own]
                    both = np.flatnonzero(mine[run])
                    here = mine[run[both]]
                    shared = np.minimum(here, more[both]) - np.minimum(here, 0) - less[both]
                    common = original_total + lost[i] + lost + np.bincount(text[both], weights=shared, minlength=len(key))
                    mine[run[own]] = 0
                    similar = common[other] / np.maximum(1, total[i] + total[other] - common[other]) >= threshold
                    for j in other[similar]:
                        if group[j] != group[i]:
                            group[group == group[j]] = group[i]
                            found.append((key[i], key[j]))
                a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    return find


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact weighted Jaccard similarity of pairs of texts."""
    for batch in batches:
        for part, pair, _, run, count in _of_pairs(batch):
            place = mix(run + _STEP * pair.astype(np.uint64))
            order = np.argsort(place)
            place, pair, count = place[order], pair[order], count[order]
            both = np.flatnonzero(place[1:] == place[:-1])
            common = np.bincount(pair[both], weights=np.minimum(count[both], count[both + 1]), minlength=len(part))
            total = np.bincount(pair, weights=count, minlength=len(part))
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(common / np.maximum(1, total - common))],
                                             names=["a", "b", "similarity"])


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, ``key`` (hash of its text) and ``class_id``, the
    least document id among the texts it is linked with, directly or through others.

    Texts are linked if their runs of five words, as multisets, have a Jaccard
    similarity of ``threshold`` or more; shorter texts are one run. Equal texts always
    share a class, all null and empty ones too. Null ids get rows as well, and are a
    class id only where a class has no other.

    Copies count once. In each band, all texts are first compared with the one that
    shares most bands with others, which is the original if the rest are its edited
    copies. Where that leaves several groups around an original, each text is compared
    with all those of other groups, in blocks, so that no link within a band is missed.
    These texts are held as their differences from the original. The comparisons are
    quadratic in their number, but a task never holds more than two blocks, and hands out
    only the links that join groups.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    banded = stored(texts.mapInArrow(_banded, "doc_id long, key long, bands array<long>, signature binary"), "bands")
    places = banded.select("key", F.explode("bands").alias("band")).distinct()
    shared = places.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    places = stored(places.join(shared, "band"), "places")
    keys = stored(places.groupBy("key").agg(F.sum("n").alias("weight")), "keys")

    def of_keys(rows: DataFrame, column: str) -> DataFrame:
        found = probable_matches(rows.select("key", column), keys, "key").join(keys, "key", "left_semi")
        return stored(found.groupBy("key").agg(F.first(column).alias(column)), column)

    known_texts, known_signatures = of_keys(texts, "text"), of_keys(banded, "signature")

    def with_both(pairs: DataFrame, known: DataFrame) -> DataFrame:
        return pairs.join(known.toDF("a", "one"), "a").join(known.toDF("b", "two"), "b").select("a", "b", "one", "two")

    def links(pairs: DataFrame) -> DataFrame:
        return with_both(pairs, known_texts).mapInArrow(_similar, "a long, b long, similarity double") \
            .where(F.col("similarity") >= threshold).select("a", "b")

    members = places.join(keys, "key").select("key", "band", "weight")
    originals = stored(members.groupBy("band").agg(F.max(F.struct("weight", "key")).alias("original"))
                       .select("band", F.col("original.key").alias("original")), "originals")
    pairs = members.join(originals, "band").where("key <> original") \
        .select(F.least("key", "original").alias("a"), F.greatest("key", "original").alias("b")).distinct()
    groups = connected_components(links(with_both(pairs, known_signatures).mapInArrow(_promising(threshold), "a long, b long")))

    around = members.join(originals, "band").where("key <> original").select("key", "original").distinct() \
        .join(groups.withColumnRenamed("node", "key"), "key", "left").select("key", "original", F.coalesce("root", "key").alias("root"))
    around = stored(around, "around")
    mixed = around.groupBy("original").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("original")
    rest = around.join(mixed, "original")
    pairs = with_both(rest.select(F.col("key").alias("a"), F.col("original").alias("b")), known_texts)
    different = stored(pairs.mapInArrow(_differences, DIFFERENCES), "differences")
    sizes = different.groupBy("original").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum(F.size("runs")) / BLOCK_RUNS)).cast("int").alias("blocks"))
    blocks = different.join(sizes, "original").join(rest, ["key", "original"]) \
        .withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int")) \
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .groupBy("original", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two")) \
        .agg(F.collect_list(F.struct("key", "root", "block", "total", "original_total", "runs", "more")).alias("texts"),
             F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("texts")
    more = stored(blocks.mapInArrow(_joining_links(threshold), "a long, b long").distinct(), "links")
    if not more.isEmpty():
        groups = connected_components(more.union(groups.toDF("a", "b")))

    located = stored(banded.select("doc_id", "key").join(groups.withColumnRenamed("node", "key"), "key", "left")
                     .select("doc_id", "key", F.coalesce("root", "key").alias("root")), "roots")
    classes = located.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return located.join(classes, "root").select("doc_id", "key", "class_id", "root")


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near duplicates: that of the least id.

    Other columns pass through under any name. Of rows that repeat id and text, one
    stays.
    """
    kept = near_duplicates(docs, threshold).groupBy("root") \
        .agg(F.min(F.struct("doc_id", "key")).alias("kept")).select("kept.*")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))
    kept = kept.select(F.coalesce("doc_id", F.lit(-1)).alias("id"), "key")
    return rows.join(kept, ["id", "key"], "left_semi").dropDuplicates(["id", "key"]).select("row.*")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(corpus_table(spark, sf_dir, "documents")).select("doc_id", "class_id")
