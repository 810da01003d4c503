"""Jobs on stores that already hold tables, and rows that must not get lost."""

from __future__ import annotations

import zipfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from dictforge.operators import models as model_ops
from dictforge.operators import trade as trade_ops
from dictforge.plans import dictionary, models, trade, workbooks
from dictforge.sources.entity_store import EntityStore
from dictforge.sources.tables import Tables, read_table, table_path

DATA = "sf0.001"


def test_valid_extract_of_an_order_with_an_orphan_is_stored(spark, store_root):
    tables = f"{store_root}/tables"
    for name in ("customer_categories", "cities", "trade_customers", "trade_order_lines"):
        read_table(spark, data_dir(DATA), name).write.parquet(table_path(tables, name))
    orders = read_table(spark, data_dir(DATA), "trade_orders")
    customer = orders.join(read_table(spark, data_dir(DATA), "trade_customers"), "CustomerID").first().CustomerID
    good = orders.limit(1).withColumns({"OrderID": F.lit(-5).cast("long"), "CustomerID": F.lit(customer).cast("long")})
    good.union(good.withColumn("CustomerID", F.lit(-1).cast("long"))).write.parquet(table_path(tables, "trade_orders"))
    trade.export_trade_entities(spark, tables, store_root=f"{store_root}/export")
    stored = EntityStore(spark, f"{store_root}/export").read("orders").collect()
    assert [(r.partition_key, r.row_key) for r in stored] == [(str(customer), "-5")]


def test_layout_of_a_file_with_a_dash_in_its_name(spark):
    active = spark.createDataFrame([("AB-CD", "No Rectype")], "file_source string, rectype string")
    stage = spark.createDataFrame([("242-AB-CD-AB-CD-MY-COL", "AB-CD", "MY-COL", "varchar(max)", 0, 1)],
                                  "row_key string, stage_table_name string, stage_column_name string, "
                                  "stage_easy_data_type string, is_base64 int, sequence_number int")
    layout = model_ops.stage_layout(active, stage).collect()
    assert {r.file_source for r in layout} == {"AB-CD"} and "MY-COL" in {r.column_name for r in layout}


def test_schemas_of_a_second_version_in_one_store(spark, store_root):
    for version in (241, 242):
        derived = models.derive_stage_schemas(spark, data_dir(DATA), v=version, store_root=store_root)
        assert derived.count() > 0


def test_order_lines_can_be_written_twice(spark, store_root):
    rows = Tables(spark, data_dir(DATA)).trade_order_lines.count()
    for _ in range(2):
        assert trade.entity_table_write(spark, data_dir(DATA), store_root=store_root).first().rows_written == rows
    assert EntityStore(spark, store_root).read("order_lines").count() == rows


def test_a_purge_never_adds_a_version(spark, store_root):
    first = dictionary.delete_versions(spark, data_dir(DATA), v=242, store_root=store_root).collect()
    second = dictionary.delete_versions(spark, data_dir(DATA), v=243, store_root=store_root).collect()
    assert sorted(first) == sorted(second) and {str(r.version) for r in second} == {"241"}


def test_scans_write_nothing_to_a_store_with_the_table(spark, store_root):
    trade.entity_upsert(spark, data_dir(DATA), store_root=store_root)
    written = len(EntityStore(spark, store_root).entries())
    assert trade.ordered_export(spark, data_dir(DATA), store_root=store_root).count() > 0
    trade.entity_partition_scan(spark, data_dir(DATA), store_root=store_root).count()
    assert len(EntityStore(spark, store_root).entries()) == written


def test_an_insert_keeps_what_is_stored(spark, store_root):
    stored = spark.createDataFrame([("made up", "1")], "partition_key string, row_key string")
    orders = trade_ops.order_entities(Tables(spark, data_dir(DATA)).trade_orders)
    EntityStore(spark, store_root).write("orders", stored.join(orders.limit(0), ["partition_key", "row_key"], "left").select(*orders.columns))
    first = trade.entity_insert(spark, data_dir(DATA), store_root=store_root).where("status = 'inserted'").count()
    again = trade.entity_insert(spark, data_dir(DATA), store_root=store_root).where("status = 'inserted'").count()
    table = EntityStore(spark, store_root).read("orders")
    assert first > 0 and again == 0 and table.count() == first + 1 and table.where("partition_key = 'made up'").count() == 1


def test_heavy_keys_at_exactly_the_share(spark):
    orders = spark.createDataFrame([(1,)] * 7 + [(i,) for i in range(2, 95)], "CustomerID long")
    assert [r.partition_key for r in trade_ops.heavy_partition_keys(orders, 0.07).collect()] == ["1"]


def test_a_damaged_workbook_stops_the_scan(spark, tmp_path):
    # Made-up damaged workbook: an archive whose sheet breaks off.
    with zipfile.ZipFile(tmp_path / "Data Dictionary Output v1.xlsx", "w") as book:
        book.writestr("xl/worksheets/sheet1.xml", "<worksheet><sheetData><row r='1'><c r='A1'><v>1</v></c></row><row")
    with pytest.raises(Exception, match="unreadable workbook"):
        workbooks.workbook_dictionary_scan(spark, str(tmp_path)).collect()
