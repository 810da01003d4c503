"""Language identification with one bit-sliced Bloom filter for all languages.

The filter maps every n-gram to a bit mask of the languages it is typical of, so one
lookup answers for all of them. A text belongs to the language whose bit is set most
often, after taking off the hits that a filter this full gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dictforge.llm.storage import corpus_table
from dictforge.llm.text import mix, text_blocks

GRAM = 4  # bytes
SLOTS = 1 << 20
# Letters in lower case; every other ASCII character counts as a space.
_LETTERS = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)],
                    dtype=np.uint8)


@dataclass
class LanguageFilter:
    """``masks[word, slot]`` has a bit for each of 64 languages per word."""

    languages: list[str]
    masks: np.ndarray

    def chance(self, language: int) -> float:
        """How often an n-gram of no language hits this one: both probes by luck."""
        bit = self.masks[language // 64] >> np.uint64(language % 64) & np.uint64(1)
        return float(bit.mean()) ** 2


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """n-grams of every text as integers, and where each text's begin. An n-gram of
    spaces only, or one that spans two texts, is 0."""
    letters = _LETTERS[data].astype(np.uint32)
    grams = np.zeros(len(data), dtype=np.uint32)
    size = max(0, len(data) - GRAM + 1)
    for k in range(GRAM):
        grams[:size] |= letters[k:k + size] << np.uint32(8 * k)
    grams[grams == 0x20202020] = 0
    for k in range(1, GRAM):
        grams[np.maximum(offsets[1:] - k, offsets[:-1])[np.diff(offsets) > 0]] = 0
    return grams, offsets


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = mix(grams.astype(np.uint64))
    return h & np.uint64(SLOTS - 1), h >> np.uint64(32) & np.uint64(SLOTS - 1)


def learn_languages(labelled: DataFrame, docs_per_language: int = 2_000, typical: float = 0.3,
                    least: int = 5) -> LanguageFilter:
    """Fit the filter on ``text`` and ``lang`` of at most about ``docs_per_language``
    random rows a language. An n-gram is typical of a language if it is seen ``least``
    times there, at ``typical`` times its rate in the language where it is commonest.
    Rows without text or language are ignored; without any rows no language is known.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}  # a row per language
    languages = sorted(sizes)
    sample = labelled.sampleBy("lang", {x: min(1.0, docs_per_language / n) for x, n in sizes.items()}, seed=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.searchsorted(languages, batch.column("lang").to_pylist())
            for row, data, offsets in text_blocks(batch.column("text")):
                grams, _ = _grams(data, offsets)
                owner = np.repeat(names[row:row + len(offsets) - 1], np.diff(offsets)).astype(np.int64)
                keys, n = np.unique((owner << 32 | grams)[grams > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys >> 32), pa.array(keys & 0xFFFFFFFF), pa.array(n)],
                                                 names=["language", "gram", "n"])

    counts = sample.mapInArrow(count, "language long, gram long, n long") \
        .groupBy("language", "gram").agg(F.sum("n").alias("n"))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("language"))
    typical_grams = counts.withColumn("rate", rate) \
        .withColumn("most", F.max("rate").over(Window.partitionBy("gram"))) \
        .where((F.col("n") >= least) & (F.col("rate") >= typical * F.col("most")))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, gram = (batch.column(i).to_numpy() for i in (0, 1))
            for slot in _slots(gram):
                yield pa.RecordBatch.from_arrays([pa.array(language // 64), pa.array(slot.astype(np.int64)),
                                                  pa.array(np.int64(1) << language % 64)],
                                                 names=["word", "slot", "bit"])

    filled = typical_grams.select("language", "gram").mapInArrow(probe, "word long, slot long, bit long") \
        .groupBy("word", "slot").agg(F.bit_or("bit").alias("mask")).toArrow()  # at most a row per slot
    masks = np.zeros((-(-len(languages) // 64) or 1, SLOTS), dtype=np.uint64)
    masks[filled["word"].to_numpy(), filled["slot"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64)
    return LanguageFilter(languages, masks)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its share of the typical n-grams, 0 to 1).

    Whole texts are read. A null text, or one without a letter, gives ``und`` and 0;
    any other gives null and 0 if the filter knows no language. Ties go to the first language
    by name. ``docs`` may have any other columns; existing columns of these two names
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        chance = [model.chance(i) for i in range(len(model.languages))]
        names = np.array([*(model.languages or [None]), "und"], dtype=object)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            found, scores = [], []
            for row, data, offsets in text_blocks(texts):
                grams, first = _grams(data, offsets)
                one, two = _slots(grams)
                real = grams > 0

                def per_text(hits: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate(([0], np.cumsum(hits)))[first])

                total, hits = per_text(real), np.zeros((max(1, len(chance)), len(first) - 1))
                for word, masks in enumerate(model.masks):
                    mask = np.where(real, masks[one] & masks[two], np.uint64(0))
                    for i in range(64 * word, min(64 * word + 64, len(chance))):
                        n = per_text((mask >> np.uint64(i % 64) & np.uint64(1)).astype(np.int64))
                        hits[i] = np.maximum(0, (n - total * chance[i]) / max(1e-9, 1 - chance[i]))
                best, everything = hits.argmax(axis=0), hits.sum(axis=0)
                share = np.where(everything > 0, hits.max(axis=0) / np.maximum(everything, 1e-9),
                                 1 / max(1, len(chance)))
                ascii_letters = per_text((_LETTERS[data] != 32) & (data < 128))
                for i in np.flatnonzero(ascii_letters == 0):
                    if not any(map(str.isalpha, texts[row + int(i)].as_py() or "")):
                        best[i], share[i] = len(names) - 1, 0
                if not chance:
                    share[:] = 0
                found.append(names[best])
                scores.append(share)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(found) if found else [], pa.string()),
                 pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, schema + ", lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; one in three is held out from training."""
    docs = corpus_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model) \
        .select("doc_id", "held_out", "lang_pred", "score")
