"""Loading by a column catalog, and hierarchies by declaration."""

from __future__ import annotations

from conftest import data_dir
from dictforge.operators.declared_hierarchy import Level, left_out, nest_levels
from dictforge.operators.layouts import conform_by_layout
from dictforge.plans import layouts, products
from dictforge.sources.entity_store import EntityStore
from dictforge.sources.tables import SCHEMAS


def test_a_made_up_layout_needs_no_code(spark):
    records = spark.createDataFrame(
        [("F_HIST", " x ", "7.50", "", "20200230", [1, None]), ("F", "X", "1234", "toolong", "20200229", None), ("G", None, "1", "a", "", [])],
        "FileSource string, RECTYPE string, PRICE string, CODE string, DAY string, PARTS array<int>")
    rows = [("PRICE", "NUMERIC", -1, 5, 2, None, "NO"), ("CODE", "String", 3, 0, 0, "zz", "NO"), ("DAY", "Date", -1, 0, 0, None, "YES"),
            ("PARTS", "Integer", -1, 0, 0, None, "NO"), ("ABSENT", "Integer", -1, 0, 0, "007", "NO")]
    layout = spark.createDataFrame([("F", "X", *r) for r in rows], SCHEMAS["staging_columns"])
    history, live, other = ({tuple(f)[:2]: tuple(f)[2:] for f in r.fields} for r in conform_by_layout(records, layout).collect())
    assert history == {("PRICE", None): ("7.50", None), ("CODE", None): ("zz", None), ("DAY", None): (None, "invalid"),
                       ("PARTS", 0): ("1", None), ("PARTS", 1): (None, "missing"), ("ABSENT", None): ("7", None)}
    assert live == {("PRICE", None): (None, "invalid"), ("CODE", None): ("toolong", "too_long"), ("DAY", None): ("2020-02-29", None),
                    ("ABSENT", None): ("7", None)}
    assert other == {(None, None): (None, "no_layout")}


def test_extracts_with_an_issue_are_quarantined(spark, store_root):
    layouts.load_records_by_layout(spark, data_dir("sf0.001"), store_root=store_root)
    for row in EntityStore(spark, store_root).read("extracts").collect():
        assert row.outcome == ("quarantined" if any(f.issue for f in row.fields) else "conformed")


def test_derived_layouts_report_no_issue(spark, store_root):
    layouts.derive_extract_layouts(spark, data_dir("sf0.001"), store_root=store_root)
    layout = EntityStore(spark, store_root).read("layouts")
    assert layouts.load_records_by_layout(spark, data_dir("sf0.001"), layout).where("issue is not null").count() == 0


def test_hierarchies_of_two_and_four_levels(spark):
    rows = [spark.createDataFrame(data, "id long, up long, name string") for data in (
        [(2, None, "b"), (1, None, "a")], [(10, 1, "aa"), (11, 9, "lost")], [(21, 10, "y"), (20, 10, "x"), (22, 11, "cut off")],
        [(30, 20, "leaf"), (31, 22, "cut off too"), (32, None, "no parent")])]
    levels = [Level(f"t{i}", "id", {"name": "name"}, "up" if i else None, f"below{i}") for i in range(4)]
    four = {r.name: r.asDict(True) for r in nest_levels(rows, levels).collect()}
    assert four == {"b": {"name": "b", "below1": []}, "a": {"name": "a", "below1": [{"name": "aa", "below2": [
        {"name": "x", "below3": [{"name": "leaf"}]}, {"name": "y", "below3": []}]}]}}
    two = {r.name: [c.name for c in r.below1] for r in nest_levels(rows[:2], levels[:2]).collect()}
    assert two == {"a": ["aa"], "b": []}
    cut = sorted((r.level, r.row_key, r.parent_key) for r in left_out(rows, levels).collect())
    assert cut == [(2, "11", "9"), (3, "22", "11"), (4, "31", "22"), (4, "32", None)]


def test_products_without_a_category_are_stored_apart(spark, store_root):
    nested = products.nest_declared_hierarchy(spark, data_dir(), store_root=store_root).collect()
    inside = sum(len(s.products) for c in nested for s in c.subcategories)
    out = EntityStore(spark, store_root).read("left_out").where("level = 3").count()
    assert inside and out and inside + out == spark.read.parquet(f"{data_dir()}/products.parquet").count()
