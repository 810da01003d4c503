"""Jobs over raw staging extracts of legacy records with repeating groups."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dictforge.operators import records as ops
from dictforge.session import new_run_folder, new_run_id
from dictforge.sources.entity_store import EntityStore, clustered
from dictforge.sources.tables import Tables


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.latest_records(Tables(spark, base_dir).legacy_records)


def legacy_records_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest delivery of every staging record."""
    return _latest(spark, base_dir)


def split_repeating(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Write base rows and child rows of the latest records; return the child rows."""
    store = EntityStore(spark, store_root or new_run_folder(spark, "split_repeating"))
    latest = _latest(spark, base_dir).checkpoint()
    store.write("base", ops.split_base(latest), cluster_by=tuple(ops.RECORD_KEYS))
    store.write("child", ops.split_children(latest), cluster_by=(*ops.RECORD_KEYS, "occ_index"))
    return store.read("child")


def assemble_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records rebuilt from their base and child rows, each child value at its position."""
    latest = _latest(spark, base_dir)
    return ops.assemble_records(ops.split_base(latest), ops.split_children(latest))


def route_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base and child table of each latest staging record."""
    return ops.route_records(_latest(spark, base_dir)).select(
        "file_source", "record_key", "base_table", "child_table")


def access_occurrence(spark: SparkSession, base_dir: str, i: int = 2, value: int = 0) -> DataFrame:
    """Occurrence ``i`` of the quantity and price groups, and the quantity group with it set to
    ``value``."""
    return ops.access_occurrence(_latest(spark, base_dir), i, value)


def conform_to_schema(spark: SparkSession, base_dir: str,
                      clock: _dt.datetime = ops.DEFAULT_CLOCK) -> DataFrame:
    """Raw staging fields cast to declared types, with declared defaults and ``clock`` for missing
    times."""
    return ops.conform_to_schema(Tables(spark, base_dir).legacy_records, clock)


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per staging layout constraint over all raw extracts."""
    return ops.check_constraints(Tables(spark, base_dir).legacy_records)


def load_legacy_records(spark: SparkSession, base_dir: str, store_root: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Load the latest live version of every record into its base table and, per
    occurrence, its child table; report rows per target table.

    Target tables (one per file, record type and history flag, and their
    children) number in the thousands, so they are stored as two datasets, base
    and child, range-clustered by (base table, file_source, record_key): each
    target table is a contiguous, sorted run of rows, and a reader of one table
    skips the others through Parquet min/max statistics (see
    :func:`read_target_table`) without a folder and small files per table. Whole
    records are clustered once, before their occurrences become rows. Each
    dataset is committed atomically under ``run_id`` (a fresh id unless given):
    a restart after a stop, with the same id, skips committed writes and redoes
    the rest.
    """
    store = EntityStore(spark, store_root or new_run_folder(spark, "legacy_load"))
    run_id = run_id or new_run_id("legacy_load")
    done = store.completed_steps(run_id)
    if not {"base", "child"} <= set(done):
        latest = _latest(spark, base_dir).where(~F.coalesce(F.col("is_deleted"), F.lit(False)))
        routed = ops.route_records(latest).withColumnRenamed("base_table", "target_table")
        routed = clustered(routed.checkpoint(), TARGET_CLUSTER).checkpoint()
        if "base" not in done:
            store.write("base", ops.split_base(routed).drop("child_table"), run_id=run_id, step="base", cluster_by=None)
        if "child" not in done:
            children = ops.split_children(routed.where(F.col("child_table").isNotNull()), "child_table")
            store.write("child", children.withColumnRenamed("child_table", "target_table"), run_id=run_id,
                        step="child", cluster_by=None)
    counts = [store.read(kind).groupBy("target_table").agg(F.count(F.lit(1)).alias("rows"))
              for kind in ("base", "child")]
    return counts[0].unionByName(counts[1])


TARGET_CLUSTER = ("target_table", *ops.RECORD_KEYS)


def read_target_table(store: EntityStore, kind: str, table: str) -> DataFrame:
    """Rows of one target table ('base' or 'child' kind); the equality on the
    leading cluster column is pushed into the Parquet scan."""
    return store.read(kind).where(F.col("target_table") == F.lit(table))


def legacy_rectype_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw discriminator spellings per file that route to the same record type."""
    return ops.rectype_spellings(Tables(spark, base_dir).legacy_records)
