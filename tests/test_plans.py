"""Plan shape: filters reach the Parquet scan and scans read only the columns used."""

from __future__ import annotations

from pyspark.sql import functions as F

import contextlib
import io
import re

from conftest import data_dir
from dictforge.operators import entities as ent
from dictforge.plans import dictionary, trade
from dictforge.sources.entity_store import EntityStore


def plan_of(df, mode: str = "simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_partition_and_prefix_scans_push_filters(spark, store_root):
    trade.entity_upsert(spark, data_dir("sf0.001"), store_root=store_root)
    orders = EntityStore(spark, store_root).read("orders")
    scan = plan_of(ent.partition_scan(orders, "1000001"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(partition_key,1000001\)", scan), scan
    prefix = plan_of(ent.prefix_scan(orders, "1000001-1"))
    assert "GreaterThanOrEqual(row_key,1000001-1)" in prefix and "LessThan(row_key,1000001-1.)" in prefix


def test_scans_prune_columns(spark):
    df = trade.partition_key_heavy_hitters(spark, data_dir("sf0.001"))
    assert "ReadSchema: struct<CustomerID:bigint>" in plan_of(df)


def test_winners_combine_before_the_shuffle(spark):
    from dictforge.plans import legacy

    plan = plan_of(legacy.legacy_records_latest(spark, data_dir("sf0.001")))
    partial = plan.find("partial_max(")
    exchange = plan.find("Exchange hashpartitioning(file_source")
    assert partial != -1 and exchange != -1 and exchange < partial, plan


def test_a_hot_key_is_numbered_in_many_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df = spark.range(20_000).selectExpr("if(id % 10 < 9, 'hot', cast(id as string)) as partition_key",
                                            "cast(id as string) as row_key")
        batched = ent.assign_batches(df, 100)
        # Rows are never dealt by the partition key alone; only counts per key are.
        assert batched.where("partition_key = 'hot'").select(F.spark_partition_id()).distinct().count() > 1
        assert batched.where("partition_key = 'hot'").select("batch_no").distinct().count() == 180
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_files_are_never_gathered_in_the_driver(spark):
    assert "Broadcast" not in plan_of(dictionary.scan_all_source_columns(spark, data_dir("sf0.001")))
