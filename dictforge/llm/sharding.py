"""Equal shards of a corpus along a Hilbert curve over document metadata.

Documents that are alike in every dimension lie close on the curve, so each shard
covers a small box of the metadata space and a reader that filters on any of the
dimensions can skip most shards.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dictforge.llm.storage import corpus_table, stored
from dictforge.operators.indexing import with_running_sum

BITS = 8  # cells per dimension: 2**BITS


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (rows x dimensions,
    values below ``2**bits``): undo the rotations of each level, then read the bits
    of all dimensions in turn as a Gray code."""
    x = cells.astype(np.int64).T.copy()
    dimensions = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dimensions):
            set_here = (x[i] >> level & 1).astype(bool)
            swap = np.where(set_here, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_here, low, swap)
            x[i] ^= swap
    gray = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(dimensions):
            gray = gray << 1 | (x[i] >> level & 1)
    shift = 1
    while shift < bits * dimensions:
        gray ^= gray >> shift
        shift *= 2
    return gray


def _text_limits(docs: DataFrame, column: str) -> list[str]:
    """The quantiles of a text column, at most one for each cell: of its distinct values
    in order, those at which the rows so far pass another equal share of all rows."""
    counts = docs.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    running = with_running_sum(counts, ["value"], "n", "upto")
    total = running.agg(F.max("upto")).first()[0]
    if not total:
        return []
    first = F.floor((F.col("upto") - F.col("n")) * (1 << BITS) / total) + 1
    last = F.least(F.floor(F.col("upto") * (1 << BITS) / total), F.lit((1 << BITS) - 1))
    found = running.where(first <= last).select("value", F.explode(F.sequence(first, last)).alias("cell"))
    return [row.value for row in found.orderBy("cell").collect()]  # at most a row per cell


def _cells(values: pa.Array, limits: list) -> np.ndarray:
    """The cell of each value: how many limits it reaches. A null lies in the first."""
    if pa.types.is_string(values.type):
        coded = values.dictionary_encode()
        places = np.array([bisect_right(limits, v) for v in coded.dictionary.to_pylist()] + [0])
        return places[coded.indices.fill_null(len(places) - 1).to_numpy()]
    numbers = values.to_numpy(zero_copy_only=False).astype(float)
    return np.where(np.isnan(numbers), 0, np.searchsorted(np.array(limits, dtype=float), numbers, "right"))


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Deal rows to ``shards`` runs of the curve whose sizes differ by one at most.

    Adds ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard), which
    replace columns of these names. Dimensions are cut at their quantiles over all rows;
    a value that many rows share takes up as many cells as its share of the rows. Rows in
    the same cell, copies included, are dealt in order of their other columns, so a large
    group of equal rows may span several shards.
    """
    docs = docs.drop("shard", "slot")
    is_text = [docs.schema[d].dataType.typeName() == "string" for d in dimensions]
    table = stored(docs.select("*", *[F.col(d).cast("string" if text else "double").alias(f"_dim{i}")
                                      for i, (d, text) in enumerate(zip(dimensions, is_text))]), "metadata")
    cuts = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    limits = [_text_limits(table, f"_dim{i}") if text
              else table.select(F.percentile_approx(f"_dim{i}", cuts, 10_000)).first()[0] or []
              for i, text in enumerate(is_text)]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.stack([_cells(batch.column(f"_dim{i}"), limit) for i, limit in enumerate(limits)], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_index(cells, BITS))],
                                             names=[*batch.schema.names, "_curve"])

    schema = table.schema.simpleString()[len("struct<"):-1]
    located = table.mapInArrow(locate, schema + ",_curve:bigint")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["_curve", *docs.columns, "_row"]
    # The row's number within its partition is the low part of the generated id.
    runs = stored(located.withColumn("_row", F.monotonically_increasing_id())
                  .repartitionByRange(parts, *order).sortWithinPartitions(*order)
                  .select(*docs.columns, F.monotonically_increasing_id().alias("_at")), "runs") \
        .withColumns({"_part": F.shiftright("_at", 33), "_in": F.col("_at").bitwiseAND((1 << 33) - 1)})
    sizes = runs.groupBy("_part").agg(F.count("*").alias("_n"))
    total = sizes.agg(F.sum("_n")).first()[0] or 0
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # a row per partition
    base = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    rank = F.col("_base") + F.col("_in")
    return runs.join(F.broadcast(base), "_part").select(
        *docs.columns, rank.alias("_rank"),
        F.expr(f"cast(({shards} * (_base + _in + 1) - 1) div {max(total, 1)} as int)").alias("shard")) \
        .select(*docs.columns, "shard", F.expr(f"_rank - (shard * {total}L) div {shards}").alias("slot"))


def write_shards(docs: DataFrame, dimensions: list[str], shards: int, folder: str) -> None:
    """Deal all rows of ``docs`` to shards and write each to a folder of its own, in slot
    order, as Parquet."""
    hilbert_shards(docs, dimensions, shards).repartitionByRange("shard", "slot") \
        .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts by language, source and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = corpus_table(spark, sf_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"))
    return hilbert_shards(docs, ["lang", "source", "size"], 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "lang", "source")
