"""Toxic passages by maximum-scoring segments of word log-odds.

Every word gets its log-odds between toxic and clean texts, shrunk by a Dirichlet
prior. One pass over a text finds all its maximal segments of positive score, and the
extreme-value law of such scores tells which of them chance does not explain in a
text of that length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dictforge.llm.storage import corpus_table

WORD = re.compile(r"[^\W\d_]+")
SEGMENTS = "array<struct<first_word:int, last_word:int, score:double>>"


@dataclass
class ToxicityModel:
    """Log-odds of telling words, the cost of any other word, and the decay and rate
    of the extreme-value law of segment scores in clean text."""

    odds: dict[str, float]
    cost: float
    decay: float
    rate: float


def forms(word: str) -> list[str]:
    """What a word is known by: itself and its beginnings, which its inflections and
    compounds share."""
    return [word, *(f"{word[:n]}*" for n in range(4, min(len(word), 10)))]


class WordOdds(dict):
    """Log-odds of each word seen: those of its most telling form, or None."""

    def __init__(self, odds: dict[str, float], size: int = 500_000):
        super().__init__()
        self.odds, self.size = odds, size

    def __missing__(self, word: str) -> float | None:
        value = max((self.odds[form] for form in forms(word) if form in self.odds), default=None)
        if len(self) < self.size:
            self[word] = value
        return value


def maximal_segments(hits: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score), in linear time.

    ``hits`` are the words that score above zero, in order; each word between them
    costs ``cost``. A segment is maximal if no longer or shorter one beats it.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before it, total after it
    total, at = 0.0, -1
    for position, score in hits:
        total -= cost * (position - at - 1)
        first, before, after = position, total, total + score
        i = len(found) - 1
        while True:
            while i >= 0 and found[i][2] >= before:  # the nearest earlier one that starts lower
                i -= 1
            if i < 0 or found[i][3] >= after:
                break
            first, before = found[i][0], found[i][2]
            del found[i:]
            i -= 1
        found.append((first, position, before, after))
        total, at = after, position
    return [(first, last, after - before) for first, last, before, after in found]


TRAINING_ROWS = 40_000


def learn_toxicity(labelled: DataFrame, max_rows: int = TRAINING_ROWS, prior: float = 0.003, least: float = 4,
                   cost: float = 0.05) -> ToxicityModel:
    """Fit on ``text`` and ``label`` (1 toxic) of about ``max_rows`` random rows.

    A word tells if its log-odds lie ``least`` standard errors above zero. Each text
    counts a word once, so that a long rant doesn't make its other words toxic, and of
    texts that share their four words of least hash, as near copies do, one counts. The prior
    weighs ``prior`` times the sample. Rows with a null label or text are ignored;
    without toxic rows no word tells.
    """
    labelled = labelled.where("label is not null and text is not null").select("text", F.col("label").cast("int"))
    least_hash = F.array_min(F.transform("words", lambda word, i: F.xxhash64(
        word, F.get("words", i + 1), F.get("words", i + 2), F.get("words", i + 3))))
    sample = labelled.sample(min(1.0, max_rows / max(labelled.count(), 1)), seed=1) \
        .withColumn("words", F.split(F.lower("text"), r"\P{L}+")) \
        .withColumn("family", least_hash).dropDuplicates(["family", "label"]).select("text", "label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[label == 1].update({form for word in set(WORD.findall(text.as_py().lower()))
                                         for form in forms(word)})
            words = list({*seen[0], *seen[1]})
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), *(pa.array([s[w] for w in words], pa.int64()) for s in seen)],
                names=["word", "clean", "toxic"])

    counts = sample.mapInArrow(count, "word string, clean long, toxic long") \
        .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).persist()
    clean, toxic = (x or 0 for x in counts.agg(F.sum("clean"), F.sum("toxic")).first())
    share = prior * (F.col("clean") + F.col("toxic"))

    def log_odds(column: str, total: int) -> F.Column:
        return F.log((F.col(column) + share) / (total + prior * (clean + toxic) - F.col(column) - share))

    error = F.sqrt(1 / (F.col("clean") + share) + 1 / (F.col("toxic") + share))
    telling = counts.withColumn("odds", log_odds("toxic", toxic) - log_odds("clean", clean)) \
        .where((F.col("odds") > least * error) & (F.col("toxic") >= 3)).collect()  # of a bounded sample
    counts.unpersist()
    odds = {row.word: row.odds for row in telling}
    chances = np.array([(row.clean + 0.5) / max(1, clean) for row in telling])
    scores = np.array([row.odds for row in telling])
    # The decay solves E[exp(decay * score)] = 1 over words of clean text.
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        grown = float(np.sum(chances * np.exp(middle * scores))) + (1 - chances.sum()) * np.exp(-middle * cost)
        low, high = (middle, high) if grown < 1 else (low, middle)
    return ToxicityModel(odds, cost, max(low, 1e-3), float(chances.sum()))


def toxic_passages(docs: DataFrame, model: ToxicityModel, significance: float = 1e-4) -> DataFrame:
    """``docs`` without ``text``, with ``score`` and the significant ``passages``.

    A passage counts if fewer than ``significance`` such segments are expected in clean
    text of that length. The score rises from 0 to 1 with the evidence, minus the log of
    that expectation, summed over the passages that count, or of the best segment if
    none does; it reaches 0.3 where one passage just counts. A text without a telling
    word, a null or an empty one included, gets 0. Existing columns of these names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in ("text", "score", "passages")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        odds = WordOdds(model.odds)
        for batch in batches:
            scores, passages = [], []
            for value in batch.column(batch.num_columns - 1):
                words, found = WORD.findall((value.as_py() or "").lower()), []
                best = total = 0.0
                hits = [(i, score) for i, score in enumerate(map(odds.__getitem__, words)) if score]
                for first, last, score in maximal_segments(hits, model.cost):
                    evidence = model.decay * score - math.log(model.rate * len(words))
                    best = max(best, evidence)
                    if evidence > -math.log(significance):
                        found.append({"first_word": first, "last_word": last, "score": score})
                        total += evidence
                scores.append(1 - 0.7 ** (max(best, total) / -math.log(significance)))
                passages.append(found)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(scores, pa.float64()),
                 pa.array(passages, pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()),
                                                        ("score", pa.float64())])))],
                names=[*others, "score", "passages"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(others).schema)
    return docs.select(*others, "text").mapInArrow(scan, f"{schema}score double, passages {SEGMENTS}")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels of those not held out."""
    docs = corpus_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = corpus_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label")) \
        .where(~held_out & F.col("label").isNotNull())
    # The sample is drawn from the labels, so that texts are not shuffled to meet them.
    chosen = labels.sample(min(1.0, TRAINING_ROWS / max(labels.count(), 1)), seed=1)
    model = learn_toxicity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return toxic_passages(docs.select("doc_id", held_out.alias("held_out"), "text"), model) \
        .select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")
