"""Benchmark passages in training text, found by winnowing.

Of every run of word groups, the group of least hash is a fingerprint, in training and
benchmark texts alike, so any shared span of full window length shares a fingerprint.
Only texts that hold one are then compared word by word with the items it came from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from dictforge.llm.storage import bit_filter, corpus_table, in_filter, stored
from dictforge.llm.text import WORD_CHARACTERS, shingles, text_blocks, word_hashes

WINDOW = 13  # words that must agree
GROUP = 6  # words that are hashed together; WINDOW - GROUP + 1 groups compete
FILTER_BITS = 24
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_CAPITALS = {code: code + 32 for code in range(65, 91)}


def fingerprints(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed fingerprints of every text, with text numbers, for shared windows of
    ``size`` words. Windows shorter than full are fingerprints themselves."""
    group = GROUP if size == WINDOW else size
    compete = size - group + 1
    groups, text = shingles(hashes, first, group)
    long_enough = np.diff(first)[text] >= size
    groups, text = groups[long_enough], text[long_enough]
    least, reach = groups, 1
    while reach < compete:  # minimum over runs of groups, doubling the run
        step = min(reach, compete - reach)
        least, reach = np.minimum(least[:len(least) - step], least[step:]), reach + step
    owner = text[:len(least)]
    inside = owner == text[len(text) - len(owner):]
    least, owner = least[inside], owner[inside]
    new = np.concatenate(([True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]))) if len(least) else inside
    return least[new].view(np.int64), owner[new]


def _item_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(1), lower=True):
            hashes, first = word_hashes(data, offsets, WORD_CHARACTERS)
            sizes = np.minimum(np.diff(first), WINDOW)
            for size in np.unique(sizes[sizes > 0]):
                found, item = fingerprints(hashes, first, int(size))
                found, item = found[sizes[item] == size], item[sizes[item] == size]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(item + row)), pa.array(found),
                     pa.array(np.full(len(found), size, np.int32))], names=["item_id", "fingerprint", "size"])


def matched_words(text: str, items: list[dict]) -> tuple[int, list[str]]:
    """Words of ``text`` inside a window of any item, and the items that have one."""
    words, hit, found = WORD.findall(text.translate(_CAPITALS)), set(), []
    positions: dict[int, dict[tuple[str, ...], list[int]]] = {}
    for item in items:
        own = WORD.findall(item["text"].translate(_CAPITALS))
        size = min(len(own), WINDOW)
        if size not in positions:
            positions[size] = {}
            for i in range(len(words) - size + 1):
                positions[size].setdefault(tuple(words[i:i + size]), []).append(i)
        starts = [i for window in {tuple(own[j:j + size]) for j in range(len(own) - size + 1)}
                  for i in positions[size].get(window, ())]
        if starts:
            found.append(item["item_id"])
            hit.update(k for i in starts for k in range(i, i + size))
    return len(hit), found


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document a benchmark (``item_id``, ``text``) holds.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. A
    document word is hit if it lies in 13 consecutive words of an item, or in a whole
    item of fewer. Adds ``n_words``, ``n_hit`` and ``items`` (ids as text, sorted) to
    the columns of ``docs`` but keeps ``text`` only where something was hit. Null and
    empty texts have no words; items without words, and an empty benchmark, hit nothing.
    Existing columns of the added names are replaced; all others pass through.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")) \
        .where("item_id is not null and text is not null")
    prints = stored(items.mapInArrow(_item_fingerprints, "item_id string, fingerprint long, size int").distinct(),
                    "fingerprints")
    sizes = [row.size_ for row in prints.select(F.col("size").alias("size_")).distinct().collect()]  # 13 at most
    shared = spark.sparkContext.broadcast(bit_filter(prints, "fingerprint", FILTER_BITS))  # of fixed size
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_words", "n_hit", "items")]
    docs = docs.select(F.struct(*others).alias("row"), F.col("text").cast("string"))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = batch.columns
            for row, data, offsets in text_blocks(texts, lower=True):
                hashes, first = word_hashes(data, offsets, WORD_CHARACTERS)
                n, found, owner = len(first) - 1, [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for size in sizes:
                    prints, text = fingerprints(hashes, first, size)
                    maybe = in_filter(shared.value, prints)
                    found.append(prints[maybe])
                    owner.append(text[maybe])
                owners = np.concatenate(owner)
                order = np.argsort(owners, kind="stable")
                ends = np.searchsorted(owners[order], np.arange(n + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)[order]))
                text = texts.take(pa.array(np.arange(row, row + n), mask=np.diff(ends) == 0))  # null without a hit
                yield pa.RecordBatch.from_arrays(
                    [rows.slice(row, n), text, pa.array(np.diff(first)), lists],
                    names=["row", "text", "n_words", "prints"])

    schema = StructType([*docs.schema.fields]).add("n_words", LongType()).add("prints", ArrayType(LongType()))
    screened = stored(docs.mapInArrow(screen, schema).withColumn("number", F.monotonically_increasing_id()), "screened")

    # Fingerprints that the filter let through, joined with the items' own.
    pairs = screened.where("size(prints) > 0").select("number", F.explode(F.array_distinct("prints")).alias("fingerprint")) \
        .join(prints.select("fingerprint", "item_id"), "fingerprint").select("number", "item_id").distinct()
    candidates = pairs.join(items.distinct(), "item_id") \
        .groupBy("number").agg(F.collect_list(F.struct("item_id", "text")).alias("near"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [matched_words(text.as_py(), near.as_py()) for text, near in zip(*batch.columns[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in hits], pa.int64()),
                 pa.array([sorted(set(found)) for _, found in hits], pa.list_(pa.string()))],
                names=["number", "n_hit", "items"])

    hits = screened.select("number", "text").where("text is not null").join(candidates, "number") \
        .mapInArrow(extend, "number long, n_hit long, items array<string>")
    return screened.join(hits, "number", "left").select(
        "row.*", F.when(F.col("n_hit") > 0, F.col("text")).alias("text"), "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated() -> F.Column:
    """At least one word in twenty of a document is a benchmark's."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents (``doc_id``, ``text`` and any columns) that are not contaminated."""
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id",
                        F.xxhash64("text").alias("hash"))
    bad = benchmark_overlap(docs.select("doc_id", F.xxhash64("text").alias("hash"), "text"), benchmark) \
        .where(contaminated()).select("doc_id", "hash").distinct()
    same = keyed["doc_id"].eqNullSafe(bad["doc_id"]) & (keyed["hash"] == bad["hash"])
    return keyed.join(bad, same, "left_anti").select("row.*")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark table."""
    found = benchmark_overlap(corpus_table(spark, sf_dir, "documents").select("doc_id", "text"),
                              corpus_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
