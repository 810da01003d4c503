"""Text quality by a support vector machine on naive Bayes features.

Features are indicators of hashed byte n-grams, each scaled by the log ratio of its
counts in good and bad texts. A linear hinge-loss model on them is fitted by dual
coordinate descent on a bounded sample, then applied to every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dictforge.llm.storage import corpus_table
from dictforge.llm.text import mix, text_blocks

GRAM = 4  # bytes
TRAINING_ROWS = 4_000
BITS = 18


@dataclass
class QualityModel:
    """Weight and squared scale of each feature; slope and shift of the probability."""

    weights: np.ndarray
    squares: np.ndarray
    slope: float
    shift: float


def _indicators(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of every text, in one array, and where each text's begin."""
    size = max(0, len(data) - GRAM + 1)
    grams = np.zeros(size, dtype=np.uint64)
    for k in range(GRAM):
        grams |= data[k:k + size].astype(np.uint64) << np.uint64(8 * k)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:size]
    inside = np.arange(size) + GRAM <= offsets[1:][text]
    keys = (text[inside] << BITS) | (mix(grams[inside]) >> np.uint64(64 - BITS)).astype(np.int64)
    keys.sort()
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return keys & ((1 << BITS) - 1), np.searchsorted(keys, np.arange(len(offsets)) << BITS)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(0)):
            features, first = _indicators(data, offsets)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(features, pa.int32()))
            yield pa.RecordBatch.from_arrays([lists, batch.column(1).slice(row, len(first) - 1)],
                                             names=["features", "label"])


def dual_coordinate_descent(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray,
                            cost: float, epochs: int) -> np.ndarray:
    """Weights of the linear hinge-loss model on unit vectors of scaled indicators;
    ``labels`` are 1 or -1. Rows are visited in another random order each time."""
    order, weights = np.random.default_rng(0), np.zeros(len(scale))
    dual = np.zeros(len(rows))
    values = [scale[r] / max(1e-12, np.sqrt(np.sum(scale[r] ** 2))) for r in rows]
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            gradient = labels[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - gradient, 0.0), cost)
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * labels[i] * values[i]
                dual[i] = new
    return weights * scale


def learn_quality(labelled: DataFrame, max_rows: int = TRAINING_ROWS, cost: float = 1.0, epochs: int = 15) -> QualityModel:
    """Fit on ``text`` and ``label`` (1 good, 0 bad) of about ``max_rows`` random rows.

    A quarter of them is kept from all training to turn margins into probabilities.
    Rows with a null label are ignored. With a single class, or none, every text gets
    the share of good rows, or one half.
    """
    labelled = labelled.where("label is not null").select("text", F.col("label").cast("int"))
    total = labelled.count()
    sample = labelled.sample(min(1.0, max_rows / max(total, 1)), seed=1) \
        .mapInArrow(_features, "features array<int>, label int").toArrow()
    lists = sample["features"].combine_chunks()
    rows = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1]) if len(lists) else []
    good = sample["label"].to_numpy() == 1
    if good.all() or not good.any():
        share = float(good.mean()) if len(good) else 0.5
        flat = np.zeros(1 << BITS)
        return QualityModel(flat, flat, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    kept_out = np.arange(len(rows)) % 4 == 3 if len(rows) >= 40 else np.zeros(len(rows), dtype=bool)

    train = np.flatnonzero(~kept_out)
    counts = np.ones((2, 1 << BITS))
    for i in train:
        counts[int(good[i]), rows[i]] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    scale = np.log(counts[1] / counts[0])
    weights = dual_coordinate_descent([rows[i] for i in train], np.where(good[train], 1, -1), scale, cost, epochs)

    check = np.flatnonzero(kept_out) if kept_out.any() else train
    margins = np.array([weights[rows[i]].sum() / max(1e-12, np.sqrt(np.sum(scale[rows[i]] ** 2))) for i in check])
    slope, shift = 1.0, 0.0
    for _ in range(200):  # logistic regression of the label on the margin
        error = 1 / (1 + np.exp(-(slope * margins + shift))) - good[check]
        slope, shift = slope - 2 * float(np.mean(error * margins)), shift - 2 * float(np.mean(error))
    return QualityModel(weights, scale ** 2, slope, shift)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and other columns of ``docs`` but ``text``, with ``score``: the
    probability, 0 to 1, that the whole text is good. A null text counts as empty and
    gets the score of a text without evidence; an existing ``score`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in ("text", "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = [np.zeros(0)]
            for _, data, offsets in text_blocks(batch.column(batch.num_columns - 1)):
                features, first = _indicators(data, offsets)

                def per_text(values: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate(([0.0], np.cumsum(values[features])))[first])

                margin = per_text(model.weights) / np.maximum(1e-12, np.sqrt(np.maximum(0, per_text(model.squares))))
                scores.append(1 / (1 + np.exp(-(model.slope * margin + model.shift))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(scores))],
                                             names=[*others, "score"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(others).schema)
    return docs.select(*others, "text").mapInArrow(score, schema + "score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from labels of those not held out."""
    docs = corpus_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = corpus_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label")) \
        .where(~held_out & F.col("label").isNotNull())
    # The sample is drawn from the labels, so that texts are not shuffled to meet them.
    chosen = labels.sample(min(1.0, TRAINING_ROWS / max(labels.count(), 1)), seed=1)
    model = learn_quality(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
