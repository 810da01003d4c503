"""Entity-table verbs as DataFrame operators: upsert, insert-only, write batches,
key scans, version purges and partition replacement.

All of them keep rows whole: winners are picked per key with an explicit total
order, never by sampling or capping a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dictforge.operators.indexing import with_running_sum

KEYS = ["partition_key", "row_key"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per ``keys``: the row that is greatest in ``order``, then in all columns.

    The row is packed into one struct led by the ordering values and reduced with
    ``max``, an aggregate that combines map-side before the shuffle: a key
    delivered millions of times still shrinks to one row per input partition
    before it is exchanged, so a hot key cannot stall a task.
    """
    cols = df.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in cols if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c).alias(f"_t{i}") for i, c in enumerate(rest)])
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return picked.select(*keys, *[F.col(f"_w._t{i}").alias(c) for i, c in enumerate(rest)]).select(*cols)


def upsert(target: DataFrame, updates: DataFrame, order: list[Column | str],
           keys: list[str] = KEYS) -> DataFrame:
    """Insert-or-replace whole entities, applying ``updates`` in ``order``.

    The result holds, per key, the greatest update in ``order`` (later properties
    replace earlier ones entirely, nulls included), and the target's entity where
    no update names the key. Applying the same updates again changes nothing.
    """
    winners = latest_per_key(updates.select(*target.columns), keys, order)
    kept = target.join(winners.select(*keys), keys, "left_anti")
    return kept.unionByName(winners)


def insert_only(target: DataFrame, updates: DataFrame, order: list[Column | str],
                keys: list[str] = KEYS) -> DataFrame:
    """Classify each update row as 'inserted' or 'conflict' under insert-only semantics.

    An update is inserted when its key is absent from ``target`` and no earlier
    update (in ``order``, ties broken by all columns) carried the key. The ranking
    window is keyed by the full entity key, whose groups are the deliveries of one
    entity.
    """
    w = Window.partitionBy(*keys).orderBy(*order, *[F.col(c) for c in updates.columns])
    existing = target.select(*keys).distinct().withColumn("_exists", F.lit(True))
    ranked = updates.withColumn("_rank", F.row_number().over(w))
    return (ranked.join(existing, keys, "left")
            .withColumn("status", F.when(F.col("_exists").isNull() & (F.col("_rank") == 1),
                                         F.lit("inserted")).otherwise(F.lit("conflict")))
            .drop("_rank", "_exists"))


def assign_batches(entities: DataFrame, size: int = 100, global_numbers: bool = True) -> DataFrame:
    """Add ``batch_no``: batches of at most ``size`` rows that never mix partition keys.

    A partition key with n entities uses exactly ceil(n / size) batch numbers. Rows are
    range-partitioned on both keys, so a hot partition key spreads over as many tasks
    as its size needs, and checkpointed once. They are numbered within their part of a
    key; where a part starts comes from aggregates with one row per part and key. Batch
    numbers are unique over all keys, or with ``global_numbers=False`` count from 0
    within each key, which needs no pass over all keys.
    """
    if size < 1:
        raise ValueError("batch size must be positive")
    parts = (entities.repartitionByRange("partition_key", "row_key")
             .withColumn("_part", F.spark_partition_id()).checkpoint())
    counts = parts.groupBy("partition_key", "_part").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy("partition_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
    if global_numbers:
        batches = counts.groupBy("partition_key").agg(F.ceil(F.sum("_c") / F.lit(size)).cast("long").alias("_nb"))
        base = with_running_sum(batches, ["partition_key"], "_nb", "_base", inclusive=False)
        starts = starts.join(base.select("partition_key", "_base"), "partition_key")
    else:
        starts = starts.withColumn("_base", F.lit(0))
    within = Window.partitionBy("_part", "partition_key").orderBy("row_key")
    return (parts.withColumn("_r", F.row_number().over(within) - 1)
            .join(starts.drop("_c"), ["_part", "partition_key"])
            .withColumn("batch_no", (F.col("_base") + F.floor((F.col("_start") + F.col("_r")) / F.lit(size)))
                        .cast("long"))
            .select(*entities.columns, "batch_no"))


def send_batches(batched: DataFrame, send: Callable[[int, list], None]) -> None:
    """Hand every batch to ``send(batch_no, rows)`` as one unit.

    Batches are partitioned by key and number and sorted within partitions, so each
    task streams its batches one after another and holds at most one batch
    (``size`` rows) in memory. A task that is retried sends its batches again, so
    ``send`` must be able to take the same batch twice.
    """
    def run(rows: Iterable) -> None:
        current, buf = None, []
        for row in rows:
            batch = (row["partition_key"], row["batch_no"])
            if batch != current and buf:
                send(current[1], buf)
                buf = []
            current = batch
            buf.append(row)
        if buf:
            send(current[1], buf)

    keys = ("partition_key", "batch_no")
    batched.repartition(*keys).sortWithinPartitions(*keys, "row_key").foreachPartition(run)


def partition_scan(entities: DataFrame, pk: str) -> DataFrame:
    """All entities of one partition key; the equality is pushed into the Parquet scan."""
    return entities.where(F.col("partition_key") == F.lit(pk))


def prefix_range(prefix: str) -> tuple[str, str]:
    """Row-key bounds [prefix, prefix + '.') for the keys 'prefix-...'.

    Since '-' < '.' < digits < '_' in binary order, the range admits 'name-...'
    while excluding 'name_HIST-...' and 'name0-...'; a bare prefix match would not.
    """
    return prefix, prefix + "."


def prefix_scan(entities: DataFrame, prefix: str) -> DataFrame:
    lo, hi = prefix_range(prefix)
    return entities.where((F.col("row_key") >= F.lit(lo)) & (F.col("row_key") < F.lit(hi)))


def prefix_scan_all(entities: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The range scans of many prefixes in one join: every entity with each ``prefix``
    whose range ``[prefix, prefix + '.')`` holds its row key.

    A key lies in that range if it is the prefix, or goes on after it with a character
    below '.'. So each key has few possible prefixes, one for each such character, and
    these are joined by equality. Both sides may be long, so neither is broadcast.
    """
    at = F.filter(F.sequence(F.lit(1), F.length("row_key") + 1),
                  lambda i: F.substr(F.col("row_key"), i, F.lit(1)) < F.lit("."))
    possible = F.transform(at, lambda i: F.substr(F.col("row_key"), F.lit(1), i - 1))
    return entities.withColumn("prefix", F.explode(possible)).join(
        prefixes.select("prefix").distinct().hint("shuffle_hash"), "prefix")


def row_key_version(row_key: Column | str = "row_key") -> Column:
    """The version prefix of a row key: its first three characters read as a number."""
    rk = F.col(row_key) if isinstance(row_key, str) else row_key
    return F.substring(rk, 1, 3).try_cast("int")


def purge_versions(entities: DataFrame, version: int, and_later: bool = True) -> DataFrame:
    """Entities left after removing version ``version`` (and, by default, every later one).

    Versions have three digits; a version outside 100-999 is rejected and
    nothing is removed.
    """
    if not 100 <= int(version) <= 999:
        return entities
    p = row_key_version()
    doomed = (p >= F.lit(int(version))) if and_later else (p == F.lit(int(version)))
    return entities.where(~F.coalesce(doomed, F.lit(False)))


def replace_partition(target: DataFrame, pk: str, rows: DataFrame) -> DataFrame:
    """Empty partition ``pk`` of ``target`` and refill it with ``rows``; other
    partitions are untouched."""
    fresh = rows.where(F.col("partition_key") == F.lit(pk)).select(*target.columns)
    return target.where(F.col("partition_key") != F.lit(pk)).unionByName(fresh)
