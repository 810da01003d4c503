"""Item hierarchies: category > customer > order > line, nested and flattened,
and backorder chains followed to their end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dictforge.operators.entities import latest_per_key

LINE_FIELDS = [("OrderLineID", "order_line_id"), ("StockItemID", "stock_item_id"),
               ("Quantity", "quantity"), ("UnitPrice", "unit_price")]


def latest_orders(orders: DataFrame) -> DataFrame:
    """One row per OrderID: the extract with the greatest LastEditedWhen."""
    return latest_per_key(orders, ["OrderID"], ["LastEditedWhen"])


def nest_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per latest order with its distinct lines as a sorted array; the
    level below the customer, whose rows stay small."""
    order_ids = orders.select("OrderID")
    distinct_lines = lines.distinct().join(order_ids, "OrderID", "left_semi")
    per_order = distinct_lines.groupBy("OrderID").agg(F.array_sort(F.collect_list(
        F.struct(*[F.col(s).alias(t) for s, t in LINE_FIELDS]))).alias("lines"))
    line_type = "array<struct<order_line_id:bigint,stock_item_id:bigint,quantity:int,unit_price:decimal(18,2)>>"
    return (orders.select("OrderID", "CustomerID", "OrderDate", "LastEditedWhen")
            .join(per_order, "OrderID", "left")
            .withColumn("lines", F.coalesce(F.col("lines"), F.array().cast(line_type))))


def nest_hierarchy(customers: DataFrame, categories: DataFrame, orders: DataFrame,
                   lines: DataFrame) -> DataFrame:
    """One row per customer holding its latest orders, each with its distinct lines.

    Built bottom-up (lines per order, then orders per customer) with
    ``collect_list`` of structs sorted by id. Orders of absent customers and lines
    of absent orders are left out; missing children give empty arrays.
    """
    latest = latest_orders(orders).join(customers.select("CustomerID"), "CustomerID", "left_semi")
    with_lines = nest_lines(latest, lines)
    per_customer = with_lines.groupBy("CustomerID").agg(F.array_sort(F.collect_list(F.struct(
        F.col("OrderID").alias("order_id"), F.col("OrderDate").alias("order_date"),
        F.col("LastEditedWhen").alias("last_edited_when"), F.col("lines")))).alias("orders"))
    cats = categories.select("CustomerCategoryID", "CustomerCategoryName")
    order_type = ("array<struct<order_id:bigint,order_date:date,last_edited_when:timestamp,lines:array<"
                  "struct<order_line_id:bigint,stock_item_id:bigint,quantity:int,unit_price:decimal(18,2)>>>>")
    return (customers.select("CustomerID", "CustomerName", "CustomerCategoryID")
            .join(cats, "CustomerCategoryID", "left")
            .join(per_customer, "CustomerID", "left")
            .select(F.col("CustomerCategoryID").alias("customer_category_id"),
                    F.col("CustomerCategoryName").alias("customer_category_name"),
                    F.col("CustomerID").alias("customer_id"), F.col("CustomerName").alias("customer_name"),
                    F.coalesce(F.col("orders"), F.array().cast(order_type)).alias("orders")))


def flatten_hierarchy(nested: DataFrame) -> DataFrame:
    """One row per order line; an order without lines, or a customer without
    orders, gives one row with null columns below it."""
    orders = nested.select("customer_id", "customer_name", F.explode_outer("orders").alias("o"))
    lines = orders.select("customer_id", "customer_name", F.col("o.order_id"), F.col("o.order_date"),
                          F.explode_outer("o.lines").alias("l"))
    return lines.select("customer_id", "customer_name", "order_id", "order_date",
                        F.col("l.order_line_id"), F.col("l.stock_item_id"), F.col("l.quantity"),
                        F.col("l.unit_price"))


def hierarchy_lines(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows that :func:`flatten_hierarchy` gives for the nested tables, by joins alone,
    so that a customer with many orders never has to fit into one row."""
    latest = latest_orders(orders).select("CustomerID", "OrderID", "OrderDate")
    return customers.select("CustomerID", "CustomerName").join(latest, "CustomerID", "left") \
        .join(lines.distinct(), "OrderID", "left").select(
            F.col("CustomerID").alias("customer_id"), F.col("CustomerName").alias("customer_name"),
            F.col("OrderID").alias("order_id"), F.col("OrderDate").alias("order_date"),
            *[F.col(s).alias(t) for s, t in LINE_FIELDS])


def backorder_chain_ends(orders: DataFrame) -> DataFrame:
    """Follow each latest order's backorder links to the last order of its chain.

    Pointer jumping: every unresolved order keeps (target, hops) and in each round
    jumps to its target's target, doubling the distance covered, so a chain of
    length L resolves in about log2(L) rounds of one join each. A round that
    resolves no order proves the remaining ones loop (every path to an end passes
    through an order that would resolve next), so they get null. Lineage is cut
    with a reliable checkpoint (in the shared checkpoint folder) every round.
    """
    latest = latest_orders(orders).select("OrderID", "BackorderOrderID")
    ids = latest.select(F.col("OrderID").alias("_id"))
    # A link that names no order ends the chain, like a null link.
    nodes = (latest.join(ids, latest["BackorderOrderID"] == ids["_id"], "left")
             .select(F.col("OrderID").alias("order_id"),
                     F.when(F.col("_id").isNotNull(), F.col("BackorderOrderID")).alias("nxt")))
    state = nodes.select(
        "order_id",
        F.coalesce(F.col("nxt"), F.col("order_id")).alias("target"),
        F.when(F.col("nxt").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("hops"),
        F.col("nxt").isNull().alias("done")).checkpoint()
    resolved_before = state.where("done").count()
    while True:
        # Only unresolved orders move; resolved ones pass through unchanged.
        t = state.select(F.col("order_id").alias("_t"), F.col("target").alias("_tt"),
                         F.col("hops").alias("_th"), F.col("done").alias("_td"))
        pending = state.where(~F.col("done"))
        stepped = (pending.join(t, pending["target"] == t["_t"], "left")
                   .select("order_id", F.col("_tt").alias("target"),
                           (F.col("hops") + F.col("_th")).alias("hops"), F.col("_td").alias("done")))
        state = state.where(F.col("done")).unionByName(stepped).checkpoint()
        resolved = state.where("done").count()
        if resolved == resolved_before:
            break
        resolved_before = resolved
    return state.select(
        F.col("order_id"),
        F.when(F.col("done"), F.col("target")).alias("chain_end"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"))
