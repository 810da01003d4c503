"""Trade export jobs: re-key the relational trade schema into entity tables,
maintain them, and check their references."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dictforge.operators import entities as ent
from dictforge.operators import hierarchy as hier
from dictforge.operators import trade as ops
from dictforge.operators.indexing import with_position
from dictforge.operators.records import stamp_audit_columns as _stamp
from dictforge.operators.records import timestamp_literal
from dictforge.session import new_run_folder, new_run_id, run_concurrently
from dictforge.sources.entity_store import EntityStore
from dictforge.sources.tables import Tables

# The order entity table keeps, per key, the extract edited last.
ORDER_EDIT_ORDER = ["last_edited_when"]


def category_entities(spark: SparkSession, base_dir: str, pk: str = "category") -> DataFrame:
    """Customer categories as entities of partition ``pk``."""
    return ops.category_entities(Tables(spark, base_dir).customer_categories, pk)


def customer_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with category and delivery-city names, keyed by category and customer."""
    t = Tables(spark, base_dir)
    return ops.customer_entities(t.trade_customers, t.customer_categories, t.cities)


def order_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """One order entity per extracted order row, keyed by customer and order."""
    return ops.order_entities(Tables(spark, base_dir).trade_orders)


def order_line_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """One order-line entity per row, keyed by order and line, money as decimal text."""
    return ops.order_line_entities(Tables(spark, base_dir).trade_order_lines)


def coerce_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer money as decimal text and the credit-hold flag as 1/0 and Y/N."""
    return ops.coerce_properties(Tables(spark, base_dir).trade_customers)


def inner_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with customer and category names; unmatched rows dropped."""
    t = Tables(spark, base_dir)
    return ops.inner_enrich(t.trade_orders, t.trade_customers, t.customer_categories)


def trade_referential_quarantine(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Rows whose parent is missing, written apart so the export can hold them back."""
    t = Tables(spark, base_dir)
    store = EntityStore(spark, store_root or new_run_folder(spark, "quarantine"))
    q = ops.referential_quarantine(t.trade_customers, t.customer_categories, t.cities,
                                   t.trade_orders, t.trade_order_lines)
    store.write("quarantine", q, cluster_by=("source_table", "record_id"))
    return store.read("quarantine")


def partition_key_heavy_hitters(spark: SparkSession, base_dir: str, phi: float = 0.01) -> DataFrame:
    """Order partition keys holding at least ``phi`` of all order rows, with their counts."""
    return ops.heavy_partition_keys(Tables(spark, base_dir).trade_orders, phi)


def stamp_audit_columns(spark: SparkSession, base_dir: str, ts: _dt.datetime = _dt.datetime(2023, 1, 1),
                        user: str = "loader") -> DataFrame:
    """The staging envelope (deleted flag, create and modify times, modifier) for every order row."""
    orders = Tables(spark, base_dir).trade_orders.select(F.col("OrderID").alias("order_id"))
    return _stamp(orders, ts, user)


# ---------------------------------------------------------------- maintained entity tables


def _upserted_orders(spark: SparkSession, base_dir: str, store: EntityStore) -> DataFrame:
    updates = ops.order_entities(Tables(spark, base_dir).trade_orders)
    current = store.read("orders", updates.schema)
    store.write("orders", ent.upsert(current, updates, ORDER_EDIT_ORDER))
    return store.read("orders")


def entity_upsert(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply every order extract as insert-or-replace in edit order; the state is
    written to a new snapshot, never over the one being read."""
    return _upserted_orders(spark, base_dir, EntityStore(spark, store_root or new_run_folder(spark, "orders")))


def entity_partition_scan(spark: SparkSession, base_dir: str, pk: str = "1000001",
                          store_root: str | None = None) -> DataFrame:
    """Every order entity of partition ``pk`` in the stored order table (built from
    the extracts if missing), with the key filter pushed into the Parquet scan."""
    store = EntityStore(spark, store_root or new_run_folder(spark, "orders"))
    orders = store.read("orders") if store.exists("orders") else _upserted_orders(spark, base_dir, store)
    return ent.partition_scan(orders, pk).select(
        "partition_key", "row_key", "order_date", "last_edited_when")


def ordered_export(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """The order entity table with 1-based positions in (partition_key, row_key)
    text order, numbered with a distributed running count."""
    store = EntityStore(spark, store_root or new_run_folder(spark, "orders"))
    orders = store.read("orders") if store.exists("orders") else _upserted_orders(spark, base_dir, store)
    keys = orders.select("partition_key", "row_key")
    return with_position(keys, ["partition_key", "row_key"]).select(
        "position", "partition_key", "row_key")


def entity_insert(spark: SparkSession, base_dir: str, cutoff: _dt.datetime = _dt.datetime(2021, 1, 1),
                  store_root: str | None = None) -> DataFrame:
    """Insert-only load of the orders edited at or after ``cutoff`` into the stored order
    table; keys already present are conflicts. A store without that table gets it from
    the earlier edits first. Inserted entities are stored as a part of their own, so what
    was stored before is neither changed nor rewritten."""
    store = EntityStore(spark, store_root or new_run_folder(spark, "orders_insert"))
    entities = ops.order_entities(Tables(spark, base_dir).trade_orders)
    if not store.exists("orders"):
        before = entities.where(F.col("last_edited_when") < timestamp_literal(cutoff))
        store.write("orders", ent.upsert(spark.createDataFrame([], before.schema), before, ORDER_EDIT_ORDER))
    after = entities.where(F.col("last_edited_when") >= timestamp_literal(cutoff))
    store.write("insert_results", ent.insert_only(store.read("orders"), after, ORDER_EDIT_ORDER), cluster_by=None)
    results = store.read("insert_results")
    inserted = results.where(F.col("status") == "inserted").drop("status")
    store.write_parts("orders", inserted.withColumn("_part", F.lit(new_run_id("insert"))), "_part")
    return results.select("partition_key", "row_key", "last_edited_when", "status")


def entity_table_write(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the order line entities as the table's new state, clustered by key, and
    report the rows written."""
    store = EntityStore(spark, store_root or new_run_folder(spark, "order_lines"))
    entities = ops.order_line_entities(Tables(spark, base_dir).trade_order_lines)
    rows = store.write("order_lines", entities)
    return spark.createDataFrame([(rows,)], "rows_written bigint")


class BatchCheck:
    """A batch sink that verifies each batch arrives whole: at most ``size`` rows of
    one partition key. A table-store client would send the rows here instead."""

    def __init__(self, size: int):
        self.size = size

    def __call__(self, batch_no: int, rows: list) -> None:
        keys = {r["partition_key"] for r in rows}
        if len(rows) > self.size or len(keys) != 1:
            raise ValueError(f"batch {batch_no} has {len(rows)} rows over {len(keys)} partition keys")


def entity_batches(spark: SparkSession, base_dir: str, size: int = 100,
                   send: Callable[[int, list], None] | None = None) -> DataFrame:
    """Customer entities numbered into write batches and handed to ``send(batch_no,
    rows)``, one batch at a time; without a writer the batches are only verified. The
    numbering is checkpointed so the writer and the returned table see the same batches."""
    entities = customer_entities(spark, base_dir).select("partition_key", "row_key")
    batched = ent.assign_batches(entities, size).checkpoint()
    ent.send_batches(batched, send or BatchCheck(size))
    return batched.select("partition_key", "row_key", "batch_no")


EXPORT_TABLES = ("categories", "customers", "orders", "order_lines")


def export_trade_entities(spark: SparkSession, base_dir: str, store_root: str | None = None,
                          run_id: str | None = None, batch_size: int = 100) -> DataFrame:
    """Re-key categories, customers, orders and order lines into four entity tables.

    Rows with a missing parent are written to a quarantine table and held back; other
    extracts of the same id are stored.
    Each table is upserted (orders in edit order, the others by full row), split
    into write batches of at most ``batch_size`` per partition key (numbered
    within the key) and committed atomically; the four writes run as concurrent
    jobs. A rerun with the same ``run_id`` (a fresh id unless given) skips the
    tables whose commit is recorded for it.
    """
    t = Tables(spark, base_dir)
    store = EntityStore(spark, store_root or new_run_folder(spark, "trade_export"))
    run_id = run_id or new_run_id("trade_export")
    done = store.completed_steps(run_id)
    if "quarantine" not in done:
        q = ops.referential_quarantine(t.trade_customers, t.customer_categories, t.cities,
                                       t.trade_orders, t.trade_order_lines)
        store.write("quarantine", q, run_id=run_id, step="quarantine", cluster_by=("source_table", "record_id"))
    held = store.read("quarantine")

    def passed(rows: DataFrame, own_id: str, parent: str, reason: str) -> DataFrame:
        listed = held.where(F.col("reason") == reason).select("record_id", "parent_id")
        return rows.join(listed, F.col(own_id).eqNullSafe(F.col("record_id"))
                         & F.col(parent).eqNullSafe(F.col("parent_id")), "left_anti")

    customers = passed(passed(t.trade_customers, "CustomerID", "CustomerCategoryID", "missing_category"),
                       "CustomerID", "DeliveryCityID", "missing_city")
    orders = passed(t.trade_orders, "OrderID", "CustomerID", "missing_customer")
    lines = passed(t.trade_order_lines, "OrderLineID", "OrderID", "missing_order")
    builds = {
        "categories": (lambda: ops.category_entities(t.customer_categories), []),
        "customers": (lambda: ops.customer_entities(customers, t.customer_categories, t.cities), []),
        "orders": (lambda: ops.order_entities(orders), ORDER_EDIT_ORDER),
        "order_lines": (lambda: ops.order_line_entities(lines), []),
    }
    counts = {n: done[n] for n in EXPORT_TABLES if n in done}

    def export(name: str) -> int:
        build, order = builds[name]
        updates = build()
        state = ent.upsert(store.read(name, updates.schema), updates, order)
        batched = ent.assign_batches(state, batch_size, global_numbers=False)
        return store.write(name, batched, run_id=run_id, step=name,
                           cluster_by=("partition_key", "batch_no", "row_key"))

    # The four tables are independent: their writes run as concurrent jobs.
    todo = [n for n in EXPORT_TABLES if n not in done]
    counts.update(zip(todo, run_concurrently(export, todo)))
    return spark.createDataFrame([(n, int(counts[n])) for n in EXPORT_TABLES], "entity_table string, rows bigint")


# ---------------------------------------------------------------- hierarchy


def nest_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer with its latest orders and each order's distinct lines, nested."""
    t = Tables(spark, base_dir)
    return hier.nest_hierarchy(t.trade_customers, t.customer_categories, t.trade_orders, t.trade_order_lines)


def flatten_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order line of each customer, with customers and orders that have none."""
    t = Tables(spark, base_dir)
    return hier.hierarchy_lines(t.trade_customers, t.trade_orders, t.trade_order_lines)


def backorder_chain_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last order of each order's backorder chain and the hops to it (null on loops)."""
    return hier.backorder_chain_ends(Tables(spark, base_dir).trade_orders)
