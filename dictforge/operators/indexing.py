"""Distributed running sums and row positions without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one task.
These helpers instead range-partition the data, compute running sums inside each
partition, and add per-partition offsets taken from a partition-level summary
(one row per partition, a size bounded by the partition count), as
``RDD.zipWithIndex`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_sum(df: DataFrame, order_cols: list[str], value: Column | str,
                     out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows up to this one in ``order_cols`` order.

    ``order_cols`` must form a total order for the result to be deterministic.
    The data is range-partitioned on ``order_cols`` and checkpointed (so every
    later step sees the same partition assignment); running sums are computed
    within each partition, and each partition's offset is the total of the
    partitions before it. Only the per-partition totals reach the driver: one
    row per partition, a size bounded by the partition count.
    """
    value = F.col(value) if isinstance(value, str) else value
    parts = (df.withColumn("_v", value.cast("long"))
             .repartitionByRange(*order_cols)
             .withColumn("_pid", F.spark_partition_id())
             .checkpoint())
    totals = {r["_pid"]: r["_t"] or 0 for r in parts.groupBy("_pid").agg(F.sum("_v").alias("_t")).collect()}
    offsets, running = [], 0
    for pid in sorted(totals):
        offsets.append((pid, running))
        running += totals[pid]
    offset_df = parts.sparkSession.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    w = (Window.partitionBy("_pid").orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = parts.withColumn("_local", F.sum("_v").over(w))
    res = local.join(F.broadcast(offset_df), "_pid", "left").withColumn(
        out, F.col("_local") + F.coalesce(F.col("_off"), F.lit(0)))
    if not inclusive:
        res = res.withColumn(out, F.col(out) - F.col("_v"))
    return res.drop("_v", "_pid", "_local", "_off")


def with_position(df: DataFrame, order_cols: list[str], out: str = "position") -> DataFrame:
    """Add a 1-based position in ``order_cols`` order (a distributed ``row_number``)."""
    return with_running_sum(df, order_cols, F.lit(1), out)
