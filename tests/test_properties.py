"""Property tests on random made-up rows: latest-version selection against a
brute-force reduction, and split/assemble against padded arrays."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from dictforge.operators import records as R
from dictforge.sources.tables import SCHEMAS

T0 = dt.datetime(2020, 1, 1)
NAMES = SCHEMAS["legacy_records"].fieldNames()

deliveries = st.lists(st.fixed_dictionaries({
    "key": st.integers(0, 4),
    "file": st.sampled_from(["F1", "F1_HIST"]),
    "modify": st.one_of(st.none(), st.integers(0, 3)),
    "dts": st.one_of(st.none(), st.integers(0, 2)),
    "mid": st.one_of(st.none(), st.sampled_from(["A", "B"])),
    "name": st.one_of(st.none(), st.sampled_from(["X", "Y"])),
    "qty": st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(0, 9)), max_size=4)),
    "item": st.one_of(st.none(), st.lists(st.sampled_from(["a", "b"]), max_size=5)),
}), min_size=1, max_size=30)


def to_row(d):
    r = {"RECORD_KEY": Decimal(d["key"]), "FileSource": d["file"], "Create_TS": T0,
         "Modify_TS": None if d["modify"] is None else T0 + dt.timedelta(hours=d["modify"] + 1),
         "DTS_DTTMSP": d["dts"], "Modify_ID": d["mid"], "ACCT_NAME": d["name"], "OCC_QTY": d["qty"],
         "OCC_ITEM": d["item"]}
    return tuple(r.get(n) for n in NAMES)


def order_key(d):
    def low(v):
        return (v is not None, v if v is not None else 0)
    eff = d["modify"] + 1 if d["modify"] is not None else 0
    return (eff, low(d["dts"]), low(d["mid"]), low(d["name"]))


@settings(max_examples=10, deadline=None)
@given(deliveries, st.integers(1, 4))
def test_latest_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame([to_row(d) for d in rows], SCHEMAS["legacy_records"]).repartition(parts)
    got = {(r.file_source, int(r.record_key)): r for r in R.latest_records(df).collect()}
    best = {}
    for d in rows:
        k = (d["file"], d["key"])
        if k not in best or order_key(d) > order_key(best[k]):
            best[k] = d
    assert set(got) == set(best)
    for k, d in best.items():
        r = got[k]
        # Ties on the ordering columns may pick any tied delivery; the ordering values must agree.
        assert (r.modify_id, r.acct_name) == (d["mid"], d["name"])
        assert r.effective_ts == (T0 + dt.timedelta(hours=d["modify"] + 1) if d["modify"] is not None else T0)


@settings(max_examples=10, deadline=None)
@given(deliveries)
def test_split_assemble_pads_to_the_longest(spark, rows):
    df = spark.createDataFrame([to_row(d) for d in rows], SCHEMAS["legacy_records"])
    latest = R.latest_records(df)
    rebuilt = {(r.file_source, int(r.record_key)): r
               for r in R.assemble_records(R.split_base(latest), R.split_children(latest)).collect()}
    for r in latest.collect():
        q, i = r.occ_qty or [], r.occ_item or []
        n = max(len(q), len(i), len(r.occ_price or []))
        a = rebuilt[(r.file_source, int(r.record_key))]
        assert a.occ_qty == q + [None] * (n - len(q))
        assert a.occ_item == i + [None] * (n - len(i))
        assert len(a.occ_price) == n
