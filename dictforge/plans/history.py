"""Jobs that follow staging records over time."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dictforge.operators import record_history as ops
from dictforge.operators.entities import assign_batches
from dictforge.operators.quality import table_changes
from dictforge.plans.legacy import load_legacy_records
from dictforge.plans.trade import BatchCheck
from dictforge.session import new_run_folder, new_run_id
from dictforge.sources.entity_store import EntityStore
from dictforge.sources.tables import Tables


def record_version_history(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Every version of every record with its time span, written to the table
    ``versions``: current and superseded versions each in a folder of their own."""
    store = EntityStore(spark, store_root or new_run_folder(spark, "record_history"))
    versions = ops.record_versions(Tables(spark, base_dir).legacy_records)
    state = F.when(F.col("valid_to").isNull(), "current").otherwise("superseded")
    store.write("versions", versions.withColumn("state", state), partition_by="state",
                cluster_by=("file_source", "record_key", "version_no"))
    return store.read("versions").drop("state")


DELIVERY_PARTS = 4


def sync_legacy_changes(spark: SparkSession, base_dir: str, cutoff: _dt.datetime = _dt.datetime(2021, 1, 1), size: int = 100,
                        send: Callable[[int, list], None] | None = None, store_root: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Find the records inserted, replaced or deleted since ``cutoff`` and hand them to
    ``send(batch_no, rows)`` in batches of at most ``size`` rows of one partition key.

    The changes are stored first, so that a rerun with the same ``run_id`` and store has
    the same batches. They are sent in a few parts, each recorded once all its batches
    are through; a rerun skips recorded parts. Batches of the part that was under way are
    sent again: since a change names the record's whole new state, applying it twice does
    no harm. Without a writer, batches are only verified.
    """
    store = EntityStore(spark, store_root or new_run_folder(spark, "sync_changes"))
    run_id = run_id or new_run_id("sync_changes")
    done = store.completed_steps(run_id)
    if "changes" not in done:
        changes = ops.record_changes(Tables(spark, base_dir).legacy_records, cutoff)
        store.write("changes", assign_batches(changes, size), run_id=run_id, step="changes", cluster_by=("batch_no", "row_key"))
    changes = store.read("changes")
    for part in range(DELIVERY_PARTS):
        if f"sent-{part}" not in done:
            batches = changes.where(F.col("batch_no") % DELIVERY_PARTS == part)
            store.write("sent_batches", ops.delivered(batches, send or BatchCheck(size)), run_id=run_id, step=f"sent-{part}",
                        cluster_by=None)
    return changes.select("partition_key", "row_key", "operation", "batch_no")


def _loaded(spark: SparkSession, base_dir: str, store_root: str) -> EntityStore:
    """The store of a load; the records are loaded first if it has none."""
    if not EntityStore(spark, store_root).exists("base"):
        load_legacy_records(spark, base_dir, store_root)
    return EntityStore(spark, store_root)


def plan_version_upgrade(spark: SparkSession, base_dir: str, a: int = 242, b: int = 243,
                         store_root: str | None = None) -> DataFrame:
    """What a move of the stored records from dictionary version ``a`` to ``b`` involves:
    the warehouse tables that are new, dropped or altered, with the rows stored in them."""
    store = _loaded(spark, base_dir, store_root or new_run_folder(spark, "version_upgrade"))
    stored = store.read("base").select("file_source", "target_table").unionByName(store.read("child").select("file_source", "target_table")) \
        .groupBy("file_source", F.col("target_table").alias("table_name")).agg(F.count(F.lit(1)).alias("rows"))
    return table_changes(Tables(spark, base_dir).dict_columns, a, b).join(stored, ["file_source", "table_name"], "left") \
        .withColumn("stored_rows", F.coalesce("rows", F.lit(0)).cast("long")).drop("rows")


def reconcile_legacy_load(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Account for every raw extract after a load into ``store_root``, per file. Loads the
    records first if the store has none. Files that don't balance are written to the
    table ``unbalanced_files``."""
    store = _loaded(spark, base_dir, store_root or new_run_folder(spark, "reconcile_load"))
    balance = ops.load_balance(Tables(spark, base_dir).legacy_records, store.read("base"), store.read("child"))
    store.write("load_balance", balance, cluster_by=("file_source",))
    store.write("unbalanced_files", ops.unbalanced(store.read("load_balance")), cluster_by=("file_source",))
    return store.read("load_balance")
