"""Trade hierarchy: nesting round trip and backorder chains against brute force."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows
from conftest import data_dir
from dictforge.operators import hierarchy as H
from dictforge.plans import trade
from dictforge.sources.tables import SCHEMAS


def test_nest_flatten_nest_round_trip(spark):
    nested = trade.nest_hierarchy(spark, data_dir())
    flat = H.flatten_hierarchy(nested)
    assert flat.count() >= nested.count()
    assert_same_rows(trade.flatten_hierarchy(spark, data_dir()).collect(), flat.collect())
    # Nesting the flat rows again gives the same orders and lines per customer.
    again = {}
    for r in flat.collect():
        orders = again.setdefault(r.customer_id, {})
        if r.order_id is not None:
            lines = orders.setdefault(r.order_id, [])
            if r.order_line_id is not None:
                lines.append((r.order_line_id, r.stock_item_id, r.quantity, r.unit_price))
    for r in nested.collect():
        got = {o.order_id: sorted(tuple(x) for x in o.lines) for o in r.orders}
        assert got == {k: sorted(v) for k, v in again[r.customer_id].items()}
        assert [o.order_id for o in r.orders] == sorted(o.order_id for o in r.orders)


def orders_frame(spark, links):
    names = SCHEMAS["trade_orders"].fieldNames()
    t = dt.datetime(2020, 1, 1)
    rows = []
    for oid, nxt, edit in links:
        row = {"OrderID": oid, "CustomerID": 1, "BackorderOrderID": nxt, "OrderDate": t.date(),
               "LastEditedWhen": t + dt.timedelta(hours=edit)}
        rows.append(tuple(row.get(n) for n in names))
    return spark.createDataFrame(rows, SCHEMAS["trade_orders"])


def brute_force(links):
    latest = {}
    for oid, nxt, edit in links:
        if oid not in latest or edit > latest[oid][1]:
            latest[oid] = (nxt, edit)
    out = []
    for start in latest:
        seen, cur, hops = {start}, start, 0
        while True:
            nxt = latest[cur][0]
            if nxt is None or nxt not in latest:
                out.append((start, cur, hops))
                break
            if nxt in seen:
                out.append((start, None, None))
                break
            seen.add(nxt)
            cur, hops = nxt, hops + 1
    return out


def test_backorder_chains(spark):
    links = [(1, 2, 0), (2, 3, 0), (3, 4, 0), (4, None, 0),  # chain
             (5, 6, 0), (6, 5, 0), (7, 5, 0),               # loop and a path into it
             (8, 99, 0),                                    # link to an absent order
             (9, 9, 0),                                     # self loop
             (10, 11, 0), (10, None, 5), (11, 12, 0), (12, None, 0)]  # re-extract cuts the link
    links += [(100 + i, 101 + i, 0) for i in range(40)] + [(140, None, 0)]
    got = H.backorder_chain_ends(orders_frame(spark, links)).collect()
    assert_same_rows(got, brute_force(links), "chains")
