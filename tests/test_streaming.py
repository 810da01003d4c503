"""Streams of extracts: any batching and arrival order, and restarts, give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from dictforge.operators import entities as ent
from dictforge.operators import trade as TR
from dictforge.sources.tables import SCHEMAS
from dictforge.streaming import latest_state as S


def order_rows(n_orders=30, edits=4):
    t = dt.datetime(2021, 1, 1)
    names = SCHEMAS["trade_orders"].fieldNames()
    rows = []
    for oid in range(n_orders):
        for e in range(edits):
            r = {"OrderID": oid, "CustomerID": 1000 + oid % 3, "OrderDate": t.date(),
                 "Comments": f"edit {e}" if e % 2 else None, "LastEditedWhen": t + dt.timedelta(hours=e)}
            rows.append(tuple(r.get(k) for k in names))
    return rows


def write_files(spark, rows, folder, parts):
    # Newest edits go into the first file, so older edits arrive late.
    rows = sorted(rows, key=lambda r: r[-1], reverse=True)
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, SCHEMAS["trade_orders"]).coalesce(1).write.parquet(f"{folder}/part{i}")


def test_late_edits_never_win_and_restart_resumes(spark):
    rows = order_rows()
    src = tempfile.mkdtemp(prefix="orders-src-")
    write_files(spark, rows, src, 2)
    work = tempfile.mkdtemp(prefix="orders-work-")
    first = S.maintain_order_entities(spark, f"{src}/part*", work_dir=work, max_files_per_trigger=1)
    before = sorted(map(tuple, first.collect()))
    # Folding the change log into a base leaves the current table unchanged.
    schema = first.schema
    assert S.compact(spark, f"{work}/out", ["partition_key", "row_key"], schema) is not None
    assert sorted(map(tuple, S.read_current(spark, f"{work}/out", ["partition_key", "row_key"], schema)
                      .collect())) == before
    # More files arrive after a stop; the restarted query resumes from its checkpoint.
    more = [tuple(r[:-1]) + (r[-1] - dt.timedelta(days=1),) for r in order_rows(40, 1)]
    spark.createDataFrame(more, SCHEMAS["trade_orders"]).write.parquet(f"{src}/part9")
    current = S.maintain_order_entities(spark, f"{src}/part*", work_dir=work, max_files_per_trigger=1)
    expected = ent.upsert(spark.createDataFrame([], TR.order_entities(spark.createDataFrame([], SCHEMAS["trade_orders"])).schema),
                          TR.order_entities(spark.createDataFrame(rows + more, SCHEMAS["trade_orders"])),
                          ["last_edited_when"])
    cols = ["partition_key", "row_key", *S.ORDER_STATE_COLUMNS]
    assert sorted(map(tuple, current.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))
    assert len(os.listdir(f"{work}/out/changes")) >= 3
