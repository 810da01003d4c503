"""Entity-table operators: upsert, insert-only, batches, scans, purges, positions."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from dictforge.operators import entities as ent
from dictforge.operators.indexing import with_position, with_running_sum
from dictforge.sources.entity_store import EntityStore

SCHEMA = "partition_key string, row_key string, v string, ts int"


def test_upsert_last_edit_wins_and_is_idempotent(spark):
    target = spark.createDataFrame([("p", "1", "old", 0), ("p", "2", "keep", 0)], SCHEMA)
    updates = spark.createDataFrame([("p", "1", "mid", 5), ("p", "1", None, 9), ("q", "3", "new", 1),
                                     ("q", "3", "new", 1)], SCHEMA)
    once = ent.upsert(target, updates, ["ts"])
    rows = sorted(map(tuple, once.collect()))
    assert rows == [("p", "1", None, 9), ("p", "2", "keep", 0), ("q", "3", "new", 1)]
    twice = ent.upsert(once, updates, ["ts"])
    assert sorted(map(tuple, twice.collect())) == rows


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 4), st.integers(0, 50)), min_size=1,
                max_size=40), st.integers(1, 4))
def test_upsert_in_batches_equals_single_apply(spark, rows, parts):
    data = [(pk, str(rk), f"{pk}{rk}@{ts}", ts) for pk, rk, ts in rows]
    data.sort(key=lambda r: r[3])
    empty = spark.createDataFrame([], SCHEMA)
    single = ent.upsert(empty, spark.createDataFrame(data, SCHEMA), ["ts"])
    state = empty
    size = math.ceil(len(data) / parts)
    for i in range(0, len(data), size):
        state = ent.upsert(state, spark.createDataFrame(data[i:i + size], SCHEMA), ["ts"])
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, single.collect()))


def test_insert_only_marks_conflicts(spark):
    target = spark.createDataFrame([("p", "1", "x", 0)], SCHEMA)
    updates = spark.createDataFrame([("p", "1", "y", 5), ("p", "2", "z", 3), ("p", "2", "z", 3),
                                     ("p", "2", "w", 7)], SCHEMA)
    got = sorted(map(tuple, ent.insert_only(target, updates, ["ts"]).select("row_key", "v", "status").collect()))
    assert got == [("1", "y", "conflict"), ("2", "w", "conflict"), ("2", "z", "conflict"), ("2", "z", "inserted")]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(1, 450), min_size=1, max_size=5), st.integers(1, 120))
def test_batches_never_mix_keys_or_overflow(spark, sizes, size):
    rows = [(f"k{i}", f"r{j:05d}") for i, n in enumerate(sizes) for j in range(n)]
    df = spark.createDataFrame(rows, "partition_key string, row_key string").repartition(5)
    got = ent.assign_batches(df, size).collect()
    assert len(got) == len(rows)
    assert len({(r.partition_key, r.row_key) for r in got}) == len(rows)
    by_batch = {}
    for r in got:
        by_batch.setdefault(r.batch_no, []).append(r.partition_key)
    assert all(len(v) <= size and len(set(v)) == 1 for v in by_batch.values())
    for i, n in enumerate(sizes):
        used = {r.batch_no for r in got if r.partition_key == f"k{i}"}
        assert len(used) == math.ceil(n / size)
    assert min(by_batch) >= 0


def test_batches_numbered_within_keys(spark):
    rows = [("hot", f"r{j:04d}") for j in range(250)] + [("cold", "r1")]
    got = ent.assign_batches(spark.createDataFrame(rows, "partition_key string, row_key string"), 100,
                             global_numbers=False).collect()
    per_key = {}
    for r in got:
        per_key.setdefault((r.partition_key, r.batch_no), 0)
        per_key[(r.partition_key, r.batch_no)] += 1
    assert per_key == {("hot", 0): 100, ("hot", 1): 100, ("hot", 2): 50, ("cold", 0): 1}


def test_send_batches_hands_each_batch_once(spark):
    rows = [("hot", f"r{j:04d}") for j in range(530)] + [("cold", "r1")]
    batched = ent.assign_batches(spark.createDataFrame(rows, "partition_key string, row_key string"), 100)
    seen = spark.sparkContext.accumulator(0)
    calls = spark.sparkContext.accumulator(0)

    def sink(batch_no, batch):
        assert len(batch) <= 100 and len({r["partition_key"] for r in batch}) == 1
        seen.add(len(batch))
        calls.add(1)

    ent.send_batches(batched, sink)
    assert seen.value == len(rows)
    assert calls.value == 7


def test_prefix_scan_range(spark):
    keys = ["242-ACCT7-T-001", "242-ACCT7_HIST-T-001", "242-ACCT70-T-001", "242-ACCT7", "242-ACCT7.",
            "242-ACCT6-T", "243-ACCT7-T-001", "242-ACCT7-"]
    df = spark.createDataFrame([(k,) for k in keys], "row_key string")
    got = sorted(r[0] for r in ent.prefix_scan(df, "242-ACCT7").collect())
    assert got == ["242-ACCT7", "242-ACCT7-", "242-ACCT7-T-001"]


def test_purge_versions(spark):
    df = spark.createDataFrame([(k,) for k in ["241-a", "242-a", "243-a", "244-a", "x-a"]], "row_key string")
    assert sorted(r[0] for r in ent.purge_versions(df, 243).collect()) == ["241-a", "242-a", "x-a"]
    assert sorted(r[0] for r in ent.purge_versions(df, 243, and_later=False).collect()) == \
        ["241-a", "242-a", "244-a", "x-a"]
    assert ent.purge_versions(df, 99).count() == 5
    assert ent.purge_versions(df, 1000).count() == 5


def test_replace_partition(spark):
    target = spark.createDataFrame([("a", "1", "s", 0), ("b", "1", "s", 0), ("b", "2", "s", 0)], SCHEMA)
    fresh = spark.createDataFrame([("b", "3", "n", 1)], SCHEMA)
    got = sorted(map(tuple, ent.replace_partition(target, "b", fresh).collect()))
    assert got == [("a", "1", "s", 0), ("b", "3", "n", 1)]


def test_positions_match_a_global_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["1", "10", "2", "9", "é"]), str(rnd.randint(0, 999))) for _ in range(500)]
    rows = list(dict.fromkeys(rows))
    df = spark.createDataFrame(rows, "partition_key string, row_key string").repartition(6)
    got = {(r.partition_key, r.row_key): r.position for r in with_position(df, ["partition_key", "row_key"]).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(rows, key=lambda r: (r[0].encode(), r[1].encode())))}
    assert got == expected
    sums = with_running_sum(df.withColumn("one", F.lit(2)), ["partition_key", "row_key"], "one", "s", inclusive=False)
    assert sorted(r.s for r in sums.collect()) == [2 * i for i in range(len(rows))]


def test_entity_store_commits_and_reads_latest(spark, store_root):
    store = EntityStore(spark, store_root)
    first = spark.createDataFrame([("p", "1", "a", 1)], SCHEMA)
    assert not store.exists("t")
    assert store.read("t", first.schema).count() == 0
    assert store.write("t", first, run_id="r", step="t") == 1
    spark.createDataFrame([("p", "9", "partial", 9)], SCHEMA).write.parquet(f"{store_root}/t/snapshot-stopped")
    assert [tuple(r) for r in store.read("t").collect()] == [("p", "1", "a", 1)]
    store.write("t", ent.upsert(store.read("t"), spark.createDataFrame([("p", "2", "b", 2)], SCHEMA), ["ts"]))
    assert store.read("t").count() == 2
    assert store.completed_steps("r") == {"t": 1}


def test_heavy_key_sketch_bounds(spark):
    from conftest import data_dir
    from dictforge.operators.trade import heavy_partition_keys_sketch
    from dictforge.sources.tables import Tables

    orders = Tables(spark, data_dir("sf0.1")).trade_orders.repartition(6)
    n = orders.count()
    exact = {r[0]: r[1] for r in orders.groupBy(F.col("CustomerID").cast("string")).count().collect()}
    phi, eps = 0.002, 0.0005
    got = {r.partition_key: r.est_rows for r in heavy_partition_keys_sketch(orders, phi, eps).collect()}
    for key, est in got.items():
        assert est <= exact[key] and exact[key] - est <= eps * n
        assert exact[key] >= (phi - eps) * n
    assert {key for key, c in exact.items() if c >= phi * n} <= set(got)
