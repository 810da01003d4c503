"""Reading the corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dictforge.session import new_run_folder


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and read it back.

    Cuts the lineage: later stages read the files, so a lost executor costs a
    re-read and never a recomputation, and several readers share one computation.
    """
    spark = df.sparkSession
    path = f"{new_run_folder(spark, 'llm')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bit_filter(keys: DataFrame, column: str, log2_bits: int) -> bytes:
    """One-hash Bloom filter of a long column: ``2**log2_bits`` bits, built by an
    OR aggregation, so what reaches the driver has a fixed size for any input."""
    slot = F.col(column).bitwiseAND((1 << log2_bits) - 1)
    words = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"),
                                 slot.bitwiseAND(63).cast("int"))).alias("bits"))
    out = np.zeros(1 << (log2_bits - 6), dtype=np.int64)
    found = words.where("word is not null").toArrow()
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out.tobytes()


def in_filter(bits: bytes, values: np.ndarray) -> np.ndarray:
    """Which 64-bit values may be among the keys of a ``bit_filter``."""
    slot = values.view(np.uint64) & np.uint64(len(bits) * 8 - 1)
    return (np.frombuffer(bits, np.uint64)[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def probable_matches(rows: DataFrame, keys: DataFrame, column: str, log2_bits: int = 24) -> DataFrame:
    """The rows whose long ``column`` may be among ``keys``, and few others: what a
    join with ``keys`` would drop anyway need not be shuffled for it."""
    shared = rows.sparkSession.sparkContext.broadcast(bit_filter(keys, column, log2_bits))
    at = rows.columns.index(column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_filter(shared.value, batch.column(at).to_numpy())))

    return rows.mapInArrow(keep, rows.schema)
