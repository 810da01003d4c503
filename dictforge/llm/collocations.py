"""Collocations: phrases whose words occur together more often than chance explains.

Phrases are counted one length after the other. A phrase can only be frequent if both
phrases one word shorter within it are, so each pass over the texts counts the phrases
that a fixed-size bit filter of the frequent shorter ones lets through. What it lets
through in error costs time but never changes a result. Tasks count into quotient
filters, which are merged by range.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dictforge.llm.counting_filter import Counter, permuted, recovered, summed, unpack
from dictforge.llm.storage import bit_filter, corpus_table, in_filter, stored
from dictforge.llm.text import byte_class, mix, text_blocks, word_hashes

BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase goes across these
WORD = byte_class(b" \t" + BREAKS)
_IS_BREAK = ~byte_class(BREAKS)
NO_LANGUAGE = "und"


class _Phrases:
    """The words of a block of texts: ids that differ by language, the places of the words,
    and how many of the following words each may form a phrase with."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        hashes, self.first = word_hashes(data, offsets, WORD)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.language = languages[text]
        self.ids = mix(hashes ^ self.language)
        inside = np.concatenate(([False], WORD[data], [False]))
        edges = np.zeros(len(data) + 1, dtype=bool)
        edges[offsets] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edges[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edges[1:])) + 1
        self.piece = np.cumsum(_IS_BREAK[data])[self.starts] + text if len(text) else text

    def sequences(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a phrase of so many words starts, and its word ids, a row for each place."""
        last = len(self.ids) - words + 1
        if last <= 0:
            return np.zeros(0, np.int64), np.zeros((words, 0), np.uint64)
        at = np.flatnonzero(self.piece[:last] == self.piece[words - 1:])
        return at, np.stack([self.ids[at + i] for i in range(words)])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Phrases, np.ndarray]]:
    for batch in batches:
        languages = batch.column(1).to_numpy().view(np.uint64)
        for row, data, offsets in text_blocks(batch.column(0), lower=True):
            yield _Phrases(data, offsets, languages[row:row + len(offsets) - 1]), data


def _range_bits(texts: DataFrame, megabytes: int = 16) -> int:
    """Ranges enough that the phrases of so much text on average meet in each."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(4, math.ceil(math.log2(1 + size / (megabytes << 20))))


def _shared_filter(phrases: DataFrame) -> bytes:
    """A bit filter of the phrases' keys: 32 bits or more for each, 32 MB at most."""
    return bit_filter(phrases, "key", min(28, max(20, math.ceil(math.log2(max(1, phrases.count()))) + 5)))


def frequent_phrases(texts: DataFrame, words: int, least: int, bits: int, shorter: DataFrame | None = None) -> DataFrame:
    """Phrases of ``words`` words that occur ``least`` times or more: their ``ids``,
    number of occurrences ``n`` and ``key``, a hash. Counted in ``2**bits`` ranges.

    ``texts`` has the columns text and language (a hash). ``shorter`` are the frequent
    phrases of one word less. With one word, each language also has a row of its own
    hash, which counts all its words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_shared_filter(shorter)) if shorter is not None else None

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(filters: Iterator[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
            found = list(filters)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int32()),
                                                  pa.array([f[1] for f in found], pa.binary())], names=["range", "filter"])

        counter = Counter(words, bits)
        for block, _ in _blocks(batches):
            if shared is None:
                yield from rows(counter.add(block.ids[None, :]))
                languages, totals = np.unique(block.language, return_counts=True)
                yield from rows(counter.add(languages[None, :], totals))
                continue
            at, ids = block.sequences(words - 1)
            frequent = np.zeros(len(block.ids) + 1, dtype=bool)
            frequent[at[in_filter(shared.value, permuted(ids)[0])]] = True
            at, ids = block.sequences(words)
            yield from rows(counter.add(ids[:, frequent[at] & frequent[at + 1]]))
        yield from rows(counter.filters())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            numbers, counts = summed(*(np.concatenate(x, axis=-1) for x in zip(*parts)))
            numbers, counts = numbers[:, counts >= least], counts[counts >= least]
            ends = np.arange(0, numbers.size + 1, words, dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(recovered(numbers).T.reshape(-1).view(np.int64)))
            return pa.RecordBatch.from_arrays([pa.array(numbers[0].view(np.int64)), ids, pa.array(counts)],
                                              names=["key", "ids", "n"])

        now, parts, waiting = None, [], 0
        for batch in batches:
            for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != now and parts:
                    yield result(parts)
                    parts, waiting = [], 0
                now = number
                parts.append(unpack(packed.as_py(), words, number, bits))
                waiting += len(parts[-1][1])
                if waiting > 2_000_000 and len(parts) > 1:
                    parts = [summed(*(np.concatenate(x, axis=-1) for x in zip(*parts)))]
                    waiting = 0
        if parts:
            yield result(parts)

    filters = texts.select("text", "language").mapInArrow(fill, "range int, filter binary")
    return filters.repartition("range").sortWithinPartitions("range").mapInArrow(merge, "key long, ids array<long>, n long")


def _spelled(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``id``, ``language`` and spelling of the words whose ``key`` is given, the first
    and last by alphabet where several share an id."""
    shared = texts.sparkSession.sparkContext.broadcast(_shared_filter(words))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.uint64)
        for block, data in _blocks(batches):
            kept = np.flatnonzero(in_filter(shared.value, block.ids))
            # Another hash, of the sums of the bytes' cubes, tells words apart that share an id.
            sums = np.concatenate(([0], np.cumsum(data.astype(np.uint64) ** 3))).astype(np.uint64)
            spelling, once = np.unique(block.ids[kept] ^ mix(sums[block.ends[kept]] - sums[block.starts[kept]]), return_index=True)
            new = ~np.isin(spelling, seen)
            seen, kept, raw = np.concatenate((seen, spelling[new])), kept[once[new]], data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.ids[kept].view(np.int64)), pa.array(block.language[kept].view(np.int64)),
                 pa.array([raw[a:b] for a, b in zip(block.starts[kept], block.ends[kept])], pa.binary()).cast(pa.string())],
                names=["id", "language", "word"])

    return texts.select("text", "language").mapInArrow(find, "id long, language long, word string") \
        .groupBy("id", "language").agg(F.min("word").alias("word"), F.max("word").alias("last"))


def _scored(phrases: DataFrame, words: DataFrame, languages: DataFrame) -> DataFrame:
    """Phrases of two words or more that no longer phrase replaces, with their worst cut."""
    long = phrases.where(F.size("ids") > 1)
    size = F.size("ids")
    # A phrase always found within a longer one is also always found within one of one word more.
    within = phrases.where(size > 2).select(F.explode(F.array(
        F.slice("ids", 1, size - 1), F.slice("ids", 2, size - 1))).alias("ids"), "n")
    kept = long.join(within, ["ids", "n"], "left_anti") \
        .join(words.select(F.col("id").alias("first"), "language"), F.get("ids", F.lit(0)) == F.col("first")) \
        .join(languages, "language").select("ids", "lang", F.col("n").alias("a"), F.col("total").alias("n"))
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))) \
        .withColumn("left", F.slice("ids", F.lit(1), F.col("k"))).withColumn("right", F.slice("ids", F.col("k") + 1, size - F.col("k")))
    both = cuts.join(phrases.select(F.col("ids").alias("left"), F.col("n").alias("l")), "left") \
        .join(phrases.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right")
    exact = {c: f"cast({c} as decimal(19, 0))" for c in ("a", "n", "l", "r")}
    score = F.expr(f"(cast(1000 * a as decimal(19, 0)) * {exact['n']}) div ({exact['l']} * {exact['r']})")
    return both.withColumn("score", score).groupBy("lang", "ids", "a", "n") \
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "ids", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each ``lang`` (null: und) of 2 to ``longest`` words by how much
    more often they occur than their parts would by chance.

    ``docs`` needs ``text`` and ``lang``; null texts have no words and other columns are
    ignored. A to Z count as lower case. Words are what stands between spaces, tabs and
    the marks ``.,;:!?`` or line breaks, and phrases don't go across these marks and
    breaks. Phrases that occur fewer than ``least`` times are left out, and those that
    only occur within a longer one. A phrase of ``a`` occurrences, cut into parts of
    ``l`` and ``r`` occurrences, scores floor(1000 * a * n / (l * r)), ``n`` being all words
    of the language; its lowest-scoring cut counts, of equal ones the first. Ties in the
    order go to the greater ``a``, then to the phrase that sorts first by its bytes.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE))
    bits = _range_bits(docs.select(F.col("text").cast("string")))
    for seed in count():  # again only if two words share an id
        texts = docs.select(F.col("text").cast("string"), F.xxhash64(lang, F.lit(seed)).alias("language"))
        phrases = level = stored(frequent_phrases(texts, 1, least, bits), "words")
        used = None
        for words in range(2, longest + 1):
            level = stored(frequent_phrases(texts, words, least, bits, level), "phrases")
            if level.isEmpty():
                break
            phrases = phrases.union(level)
            used = used or stored(level.select(F.explode("ids").alias("key")).distinct(), "used")
        spelled = stored(_spelled(texts, used if used is not None else phrases.select("key").limit(0)), "spelled")
        if spelled.where("word <> last").isEmpty():
            break
    languages = docs.select(lang.alias("lang"), F.xxhash64(lang, F.lit(seed)).alias("language")).distinct() \
        .join(phrases.where(F.size("ids") == 1).select(F.get("ids", F.lit(0)).alias("language"), F.col("n").alias("total")), "language")
    order = [F.desc("score"), F.desc("a")]
    best = _scored(phrases, spelled, languages).withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))) \
        .where(F.col("rank") <= top)  # ties of the last place are told apart by their words
    spelled_out = best.select("*", F.posexplode("ids").alias("at", "id")).join(spelled.select("id", "word"), "id") \
        .groupBy("lang", "ids", "a", "l", "r", "n", "score") \
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w.word), " ").alias("phrase"))
    ranked = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return spelled_out.withColumn("rank", ranked.cast("long")).where(F.col("rank") <= top) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The collocations of all documents by language."""
    return collocations(corpus_table(spark, sf_dir, "documents"))
