"""Publishing the dictionary: reruns, resumption after a stop, and derived layouts."""

from __future__ import annotations

import pytest

from conftest import data_dir
from dictforge.operators import dictionary as D
from dictforge.operators import models as M
from dictforge.plans import dictionary, legacy, models, trade
from dictforge.session import new_run_folder
from dictforge.sources.entity_store import EntityStore
from dictforge.sources.tables import Tables


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_publish_is_repeatable(spark, store_root):
    first = rows_of(dictionary.publish_dictionary_version(spark, data_dir(), store_root=store_root))
    again = rows_of(dictionary.publish_dictionary_version(spark, data_dir(), store_root=store_root))
    fresh = rows_of(dictionary.publish_dictionary_version(spark, data_dir(), store_root=new_run_folder(spark, "t")))
    assert first == again == fresh
    assert {t for t, _ in first} == set(dictionary.PUBLISH_STEPS)
    store = EntityStore(spark, store_root)
    for table, n in first:
        keys = store.read(table).select("partition_key", "row_key")
        assert keys.count() == keys.distinct().count() == n


@pytest.mark.parametrize("stop_after", [0, 1, 3])
def test_resume_after_stop(spark, stop_after):
    reference = rows_of(dictionary.publish_dictionary_version(spark, data_dir(), store_root=new_run_folder(spark, "t")))
    root = new_run_folder(spark, "t")
    steps = dictionary.PUBLISH_STEPS
    run_id = "publish-resume-test"
    dictionary.publish_dictionary_version(spark, data_dir(), store_root=root, run_id=run_id,
                                          steps=steps[:stop_after])
    t = Tables(spark, data_dir())
    # The stop happens inside the next table's write: a snapshot exists but was never committed.
    t.dict_columns.limit(3).write.parquet(f"{root}/{steps[stop_after]}/snapshot-stopped")
    resumed = rows_of(dictionary.publish_dictionary_version(spark, data_dir(), store_root=root, run_id=run_id))
    assert resumed == reference


def test_empty_version_writes_nothing(spark, store_root):
    got = dict(rows_of(dictionary.publish_dictionary_version(spark, data_dir(), v=999, store_root=store_root)))
    assert set(got) == set(dictionary.PUBLISH_STEPS) and not any(got.values())
    assert EntityStore(spark, store_root).entries() == []


def files_of(spark, root, part):
    return sorted(e["snapshot"] for e in EntityStore(spark, root).entries() if e["part"] == part)


def test_several_versions_are_published_like_one_after_another(spark, store_root):
    one_by_one = new_run_folder(spark, "t")
    for v in (243, 241):
        dictionary.publish_dictionary_version(spark, data_dir(), v=v, store_root=one_by_one)
    got = rows_of(dictionary.publish_dictionary_versions(spark, data_dir(), [241, 243, 241, 999], store_root=store_root))
    assert len(got) == 15 and all(n == 0 for _, v, n in got if v == 999) and all(n for _, v, n in got if v != 999)
    a, b = EntityStore(spark, one_by_one), EntityStore(spark, store_root)
    for table in dictionary.PUBLISH_STEPS:
        assert rows_of(a.read(table)) == rows_of(b.read(table).select(*a.read(table).columns)), table


def test_other_versions_stay_untouched(spark, store_root):
    dictionary.publish_dictionary_versions(spark, data_dir(), [241], store_root=store_root)
    before = files_of(spark, store_root, "MAIN-241")
    again = rows_of(dictionary.publish_dictionary_versions(spark, data_dir(), [242], store_root=store_root))
    assert again == rows_of(dictionary.publish_dictionary_versions(spark, data_dir(), [242], store_root=store_root))
    assert files_of(spark, store_root, "MAIN-241") == before
    assert {r.version for r in EntityStore(spark, store_root).read("versions").collect()} == {241, 242}


def test_schemas_of_another_environment_in_one_store(spark, store_root):
    main = rows_of(models.derive_stage_schemas(spark, data_dir(), store_root=store_root))
    assert rows_of(models.derive_stage_schemas(spark, data_dir(), env="TEST", store_root=store_root)) == main


def test_stage_schemas_from_published_tables(spark, store_root):
    derived = models.derive_stage_schemas(spark, data_dir(), store_root=store_root)
    store = EntityStore(spark, store_root)
    active = D.active_sources(store.read("sources"), "MAIN-242")
    stage = store.read("stage").where("row_key like '242-%'")
    expected = M.stage_layout(active, stage)
    assert rows_of(derived) == rows_of(expected)
    layout = models.stage_layout(spark, data_dir()).collect()
    for item in {(r.file_source, r.item_name) for r in layout}:
        cols = sorted((r.position, r.column_name) for r in layout if (r.file_source, r.item_name) == item)
        assert [p for p, _ in cols] == list(range(1, len(cols) + 1))
        assert cols[1][1] == "DTS_DTTMSP" and cols[-1][1] == "Modify_ID"
        assert cols[0][1] == (f"{item[0]}_RECORD_KEY" if item[1].endswith("_REOCCUR") else "RECORD_KEY")


def test_loads_are_repeatable(spark, store_root):
    a = rows_of(legacy.load_legacy_records(spark, data_dir(), store_root=store_root, run_id="load"))
    b = rows_of(legacy.load_legacy_records(spark, data_dir(), store_root=store_root, run_id="load"))
    c = rows_of(legacy.load_legacy_records(spark, data_dir(), store_root=store_root))
    assert a == b == c
    latest = legacy.legacy_records_latest(spark, data_dir()).where("not coalesce(is_deleted, false)")
    base_total = sum(n for t, n in a if not t.endswith("_REOCCUR"))
    assert base_total == latest.count()
    table, n = max((r for r in a if not r[0].endswith("_REOCCUR")), key=lambda r: r[1])
    one = legacy.read_target_table(EntityStore(spark, store_root), "base", table)
    assert one.count() == n
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        one.explain()
    assert f"EqualTo(target_table,{table})" in buf.getvalue()
    e1 = rows_of(trade.export_trade_entities(spark, data_dir(), store_root=store_root))
    e2 = rows_of(trade.export_trade_entities(spark, data_dir(), store_root=store_root))
    e3 = rows_of(trade.export_trade_entities(spark, data_dir(), store_root=store_root, run_id="export"))
    e4 = rows_of(trade.export_trade_entities(spark, data_dir(), store_root=store_root, run_id="export"))
    assert e1 == e2 == e3 == e4
    store = EntityStore(spark, store_root)
    batches = store.read("orders").groupBy("partition_key", "batch_no").count().collect()
    assert max(r["count"] for r in batches) <= 100
    per_key = {}
    for r in batches:
        per_key.setdefault(r.partition_key, []).append((r.batch_no, r["count"]))
    for key, used in per_key.items():
        n = sum(c for _, c in used)
        assert sorted(b for b, _ in used) == list(range(-(-n // 100))), key
