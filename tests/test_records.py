"""Legacy record operators on small made-up extracts with odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dictforge.operators import records as R
from dictforge.sources.tables import SCHEMAS

T0 = dt.datetime(2020, 1, 1)


def raw(spark, rows):
    """Rows as dicts over the legacy_records schema; unspecified fields are null."""
    names = SCHEMAS["legacy_records"].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["legacy_records"])


def rec(key, file="F1", **kw):
    base = {"RECORD_KEY": Decimal(key), "FileSource": file, "Create_TS": T0, "DTS_DTTMSP": 20200101}
    base.update(kw)
    return base


def test_latest_ignores_delivery_order(spark):
    rows = [rec(1, Modify_TS=T0 + dt.timedelta(days=1), ACCT_NAME="NEW"),
            rec(1, Modify_TS=None, ACCT_NAME="OLD"),
            rec(1, Modify_TS=T0 + dt.timedelta(days=1), ACCT_NAME="NEW", DTS_DTTMSP=20200102, Modify_ID="Z"),
            rec(2, file="F1_HIST", Modify_TS=None, ACCT_NAME=None),
            rec(2, file="F1_HIST", Modify_TS=None, ACCT_NAME="A"),
            rec(2, Modify_TS=None)]
    a = sorted(map(tuple, R.latest_records(raw(spark, rows)).collect()))
    b = sorted(map(tuple, R.latest_records(raw(spark, list(reversed(rows))).repartition(3)).collect()))
    assert a == b and len(a) == 3
    by_key = {(r[0], int(r[1])): r for r in a}
    assert by_key[("F1", 1)][11] == "Z"
    assert by_key[("F1_HIST", 2)][3] == "A"


def test_split_then_assemble_round_trip(spark):
    rows = [rec(1, OCC_QTY=[1, 2, 3], OCC_PRICE=[Decimal("1.10"), None], OCC_ITEM=["a", "b", "c"]),
            rec(2, OCC_QTY=None, OCC_PRICE=None, OCC_ITEM=None),
            rec(3, OCC_QTY=[], OCC_PRICE=[Decimal("2.00")], OCC_ITEM=None),
            rec(4, OCC_QTY=[None, 5], OCC_PRICE=None, OCC_ITEM=["x", None, "z", "w"])]
    latest = R.latest_records(raw(spark, rows))
    children = R.split_children(latest)
    got = {int(r.record_key): r for r in children.collect()}
    assert children.count() == 3 + 0 + 1 + 4
    assert children.where("record_key = 1 and occ_index = 2").first().price is None
    assert int(got[3].occ_index) == 0 and got[3].qty is None
    rebuilt = {int(r.record_key): r for r in R.assemble_records(R.split_base(latest), children).collect()}
    assert rebuilt[1].occ_qty == [1, 2, 3] and rebuilt[1].occ_price == [Decimal("1.10"), None, None]
    assert rebuilt[2].occ_qty == [] and rebuilt[2].occ_item == []
    assert rebuilt[3].occ_qty == [None] and rebuilt[3].occ_price == [Decimal("2.00")]
    assert rebuilt[4].occ_qty == [None, 5, None, None] and rebuilt[4].occ_item == ["x", None, "z", "w"]


def test_assemble_fills_gaps(spark):
    base = spark.createDataFrame([("F", 1), ("F", 2)], "file_source string, record_key int")
    children = spark.createDataFrame([("F", 1, 4, 40, None, "e"), ("F", 1, 1, 10, Decimal("1.00"), "b")],
                                     "file_source string, record_key int, occ_index int, qty int, price decimal(18,2), item string")
    one, two = R.assemble_records(base, children).orderBy("record_key").collect()
    assert (one.occ_qty, one.occ_item) == ([None, 10, None, None, 40], [None, "b", None, None, "e"])
    assert one.occ_price == [None, Decimal("1.00"), None, None, None] and two.occ_qty == two.occ_price == []


def test_rebuild_from_tables_with_columns_of_their_own(spark, store_root):
    def store(table, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{store_root}/{table}")

    key = "file_source string, record_key decimal(30,0)"
    store("base/F_A", [("F", Decimal(1), "a", "Ann")], f"{key}, rectype string, acct_name string")
    store("base/F_B_HIST", [("F_HIST", Decimal(1), "b ", Decimal("2.50"))], f"{key}, rectype string, amt_0 decimal(18,2)")
    store("base/deep/G", [("G", Decimal(7))], key)
    store("child/F_A_REOCCUR", [("F", Decimal(1), 2, 5)], f"{key}, occ_index int, qty int")
    store("child/F_B_HIST_REOCCUR", [("F_HIST", Decimal(1), 0, "x")], f"{key}, occ_index int, item string")
    got = R.rebuild_records(spark, f"{store_root}/base", f"{store_root}/child").orderBy("file_source").collect()
    assert [(r.file_source, r.rectype, r.acct_name, r.amt_0, r.occ_qty, r.occ_price, r.occ_item) for r in got] == [
        ("F", "a", "Ann", None, [None, None, 5], [None] * 3, [None] * 3),
        ("F_HIST", "b ", None, Decimal("2.50"), [None], [None], ["x"]), ("G", None, None, None, [], [], [])]


def test_route_records(spark):
    rows = [rec(1, RECTYPE=" a ", OCC_QTY=[1]), rec(2, file="F1_HIST", RECTYPE=None),
            rec(3, RECTYPE="  "), rec(4, file="HIST", RECTYPE="b", OCC_ITEM=[None])]
    got = {int(r.record_key): (r.base_table, r.child_table)
           for r in R.route_records(R.latest_records(raw(spark, rows))).collect()}
    assert got == {1: ("F1_A", "F1_A_REOCCUR"), 2: ("F1_HIST", None), 3: ("F1", None),
                   4: ("HIST_B", "HIST_B_REOCCUR")}


def test_access_occurrence(spark):
    rows = [rec(1, OCC_QTY=[1, 2, 3], OCC_PRICE=[Decimal("1.00")]), rec(2, OCC_QTY=[1, 2]), rec(3, OCC_QTY=None)]
    got = {int(r.record_key): r for r in R.access_occurrence(R.latest_records(raw(spark, rows)), 2, 0).collect()}
    assert (got[1].qty_at, got[1].price_at, got[1].occ_qty_set) == (3, None, [1, 2, 0])
    assert (got[2].qty_at, got[2].occ_qty_set) == (None, [1, 2])
    assert (got[3].qty_at, got[3].occ_qty_set) == (None, None)


def test_conform_and_constraints(spark):
    rows = [rec(1, DATE="20200229", STATUS_CD="", Modify_TS=None, Modify_ID="x" * 21, ACCT_NAME="é" * 41),
            rec(1, DATE="20190229", STATUS_CD="B", Modify_TS=T0, OCC_QTY=[1], OCC_PRICE=[Decimal("1.00")]),
            rec(2, DATE="00000000", OCC_QTY=[1], OCC_PRICE=None),
            rec(3, DATE="2020011", Modify_TS=T0),
            rec(4, DATE=None, Modify_TS=T0)]
    conformed = {(int(r.record_key), r.status_cd): r for r in R.conform_to_schema(raw(spark, rows)).collect()}
    assert conformed[(1, "A")].record_date == dt.date(2020, 2, 29)
    assert conformed[(1, "A")].modify_ts == dt.datetime(2023, 1, 1)
    assert conformed[(1, "B")].record_date is None
    counts = {r.constraint_name: r.violations for r in R.check_constraints(raw(spark, rows)).collect()}
    assert counts == {"key_repeated": 1, "required_modify_ts": 2, "length_modify_id": 1, "length_acct_name": 1,
                      "invalid_date": 4, "ragged_group": 2}
    empty = {r.constraint_name: r.violations for r in R.check_constraints(raw(spark, [])).collect()}
    assert set(empty.values()) == {0} and len(empty) == 6
