"""Records over time: changes sent in batches, and the balance of a load."""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

from conftest import data_dir
from dictforge.operators.records import latest_records
from dictforge.plans import history, legacy
from dictforge.session import new_run_folder
from dictforge.sources.entity_store import EntityStore
from dictforge.sources.tables import Tables

CUTOFF = dt.datetime(2021, 1, 1)


def state(rows) -> dict:
    return {(r.file_source, str(r.record_key)): (r.effective_ts.isoformat(), r.acct_name) for r in rows if not r.is_deleted}


def file_writer(folder: Path, stop_at: int | None = None):
    """Writes each batch to a file of its own; fails at a batch, if asked to."""
    target = str(folder)

    def write(batch_no: int, rows: list) -> None:
        if batch_no == stop_at:
            raise ConnectionError("the store is away")
        changes = [(r["partition_key"], r["row_key"], r["operation"], r["effective_ts"].replace(tzinfo=None).isoformat(), r["acct_name"])
                   for r in rows]
        Path(target, f"{batch_no}.json").write_text(json.dumps(changes))

    return write


def test_changes_in_any_order_give_the_new_state_also_after_a_stop(spark, tmp_path):
    raw = Tables(spark, data_dir()).legacy_records
    before = raw.where(f"coalesce(Modify_TS, Create_TS) < '{CUTOFF}'")
    store, target = new_run_folder(spark, "tests"), state(latest_records(before).collect())
    try:
        history.sync_legacy_changes(spark, data_dir(), size=7, send=file_writer(tmp_path, 5), store_root=store, run_id="r")
        raise AssertionError("the first run stops")
    except Exception as error:
        assert "the store is away" in str(error)
    rows = history.sync_legacy_changes(spark, data_dir(), size=7, send=file_writer(tmp_path), store_root=store, run_id="r").collect()
    files = list(tmp_path.glob("*.json"))
    random.Random(1).shuffle(files)
    assert {int(f.stem) for f in files} == {r.batch_no for r in rows}
    seen = []
    for file in files:
        batch = json.loads(file.read_text())
        assert len(batch) <= 7 and len({change[0] for change in batch}) == 1
        for partition_key, row_key, operation, *values in batch:
            key = (partition_key, row_key)
            assert (key in target) == (operation != "insert")
            seen.append((*key, operation))
            if operation == "delete":
                del target[key]
            else:
                target[key] = tuple(values)
    assert target == state(latest_records(raw).collect())
    assert sorted(seen) == sorted((r.partition_key, r.row_key, r.operation) for r in rows)


def test_nothing_is_sent_again_after_a_complete_run(spark, tmp_path):
    store = new_run_folder(spark, "tests")
    history.sync_legacy_changes(spark, data_dir("sf0.001"), store_root=store, run_id="r")
    history.sync_legacy_changes(spark, data_dir("sf0.001"), send=file_writer(tmp_path), store_root=store, run_id="r")
    assert not list(tmp_path.iterdir())


def test_open_spans_are_the_latest_records(spark):
    versions = history.record_version_history(spark, data_dir()).collect()
    latest = {(r.file_source, r.record_key): r.effective_ts for r in legacy.legacy_records_latest(spark, data_dir()).collect()}
    assert {(r.file_source, r.record_key): r.valid_from for r in versions if r.valid_to is None} == latest
    by_number = {(r.file_source, r.record_key, r.version_no): r for r in versions}
    for (file, key, number), row in by_number.items():
        if row.valid_to:
            assert by_number[file, key, number + 1].valid_from == row.valid_to


def test_a_removed_record_is_missing(spark, store_root):
    legacy.load_legacy_records(spark, data_dir("sf0.001"), store_root)
    store = EntityStore(spark, store_root)
    lost = store.read("base").orderBy("file_source", "record_key").first()
    store.write("base", store.read("base").where(
        f"not (file_source = '{lost.file_source}' and record_key = {lost.record_key})"), cluster_by=legacy.TARGET_CLUSTER)
    balance = history.reconcile_legacy_load(spark, data_dir("sf0.001"), store_root).collect()
    assert {r.file_source: r.missing for r in balance if r.missing} == {lost.file_source: 1}
    assert all(r.extracts == r.superseded + r.deleted + r.stored + r.missing for r in balance)
    assert [r.file_source for r in EntityStore(spark, store_root).read("unbalanced_files").collect()] == [lost.file_source]
