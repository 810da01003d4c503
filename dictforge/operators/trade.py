"""Re-keying the relational trade schema into entity tables.

All four exports are configurations of :func:`to_entities`: a partition key, a
row key (both ids as decimal text) and a projection of properties. Lookups
(categories, cities) are joined with plain joins; Catalyst broadcasts them
because their measured size is below the broadcast threshold, and falls back to
a shuffle join if a lookup ever outgrows it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dictforge.functions.keys import decimal_text


def id_text(c: str) -> Column:
    """An integer id as decimal text without padding."""
    return F.col(c).cast("string")


def to_entities(df: DataFrame, partition_key: Column, row_key: Column,
                properties: list[Column]) -> DataFrame:
    return df.select(partition_key.alias("partition_key"), row_key.alias("row_key"), *properties)


def category_entities(categories: DataFrame, pk: str = "category") -> DataFrame:
    return to_entities(categories, F.lit(pk), id_text("CustomerCategoryID"), [
        F.col("CustomerCategoryID").alias("customer_category_id"),
        F.col("CustomerCategoryName").alias("customer_category_name")])


def customer_entities(customers: DataFrame, categories: DataFrame, cities: DataFrame) -> DataFrame:
    """Customers with category and delivery-city names; customers lacking either are dropped."""
    cat = categories.select("CustomerCategoryID", "CustomerCategoryName")
    city = cities.select(F.col("CityID").alias("DeliveryCityID"), F.col("CityName").alias("_city"))
    joined = customers.join(cat, "CustomerCategoryID").join(city, "DeliveryCityID")
    return to_entities(joined, id_text("CustomerCategoryID"), id_text("CustomerID"), [
        F.col("CustomerID").alias("customer_id"), F.col("CustomerName").alias("customer_name"),
        F.col("CustomerCategoryName").alias("customer_category_name"),
        F.col("BillToCustomerID").alias("bill_to_customer_id"),
        F.col("BuyingGroupID").alias("buying_group_id"),
        F.col("PrimaryContactPersonID").alias("primary_contact_person_id"),
        F.col("DeliveryCityID").alias("delivery_city_id"), F.col("_city").alias("delivery_city_name"),
        F.col("PostalCityID").alias("postal_city_id"),
        decimal_text("CreditLimit", 2).alias("credit_limit"),
        F.col("AccountOpenedDate").alias("account_opened_date"),
        decimal_text("StandardDiscountPercentage", 3).alias("standard_discount_percentage"),
        F.col("IsOnCreditHold").alias("is_on_credit_hold"), F.col("PaymentDays").alias("payment_days"),
        F.col("PhoneNumber").alias("phone_number"), F.col("WebsiteURL").alias("website_url"),
        F.col("ValidFrom").alias("valid_from")])


ORDER_PROPERTIES = [("OrderID", "order_id"), ("CustomerID", "customer_id"),
                    ("SalespersonPersonID", "salesperson_person_id"),
                    ("PickedByPersonID", "picked_by_person_id"), ("BackorderOrderID", "backorder_order_id"),
                    ("OrderDate", "order_date"), ("CustomerPurchaseOrderNumber", "customer_purchase_order_number"),
                    ("IsUndersupplyBackordered", "is_undersupply_backordered"), ("Comments", "comments"),
                    ("PickingCompletedWhen", "picking_completed_when"), ("LastEditedBy", "last_edited_by"),
                    ("LastEditedWhen", "last_edited_when")]


def order_entities(orders: DataFrame) -> DataFrame:
    """One entity per extracted order row, keyed (customer, order); repeats are kept
    for the upsert to resolve."""
    return to_entities(orders, id_text("CustomerID"), id_text("OrderID"),
                       [F.col(s).alias(t) for s, t in ORDER_PROPERTIES])


def order_line_entities(lines: DataFrame) -> DataFrame:
    """One entity per order line row, keyed (order, line), money as decimal text."""
    return to_entities(lines, id_text("OrderID"), id_text("OrderLineID"), [
        F.col("OrderLineID").alias("order_line_id"), F.col("OrderID").alias("order_id"),
        F.col("StockItemID").alias("stock_item_id"), F.col("Description").alias("description"),
        F.col("PackageTypeID").alias("package_type_id"), F.col("Quantity").alias("quantity"),
        decimal_text("UnitPrice", 2).alias("unit_price"), decimal_text("TaxRate", 3).alias("tax_rate"),
        F.col("PickedQuantity").alias("picked_quantity"),
        F.col("PickingCompletedWhen").alias("picking_completed_when"),
        F.col("LastEditedBy").alias("last_edited_by"), F.col("LastEditedWhen").alias("last_edited_when")])


def coerce_properties(customers: DataFrame) -> DataFrame:
    """Money as plain decimal text, the credit-hold flag as 1/0 and as Y/N."""
    hold = F.col("IsOnCreditHold")
    return customers.select(
        F.col("CustomerID").alias("customer_id"),
        decimal_text("CreditLimit", 2).alias("credit_limit_text"),
        decimal_text("StandardDiscountPercentage", 3).alias("discount_text"),
        hold.cast("int").alias("credit_hold_int"),
        F.when(hold, F.lit("Y")).when(~hold, F.lit("N")).alias("credit_hold_yn"))


def inner_enrich(orders: DataFrame, customers: DataFrame, categories: DataFrame) -> DataFrame:
    """Orders with customer and category names; unmatched rows are dropped.

    The hot customer's orders stay on the streamed side of the join: the
    customer and category sides are joined first and are what gets broadcast
    (or, past the threshold, split by adaptive skew handling).
    """
    dims = (customers.select("CustomerID", "CustomerName", "CustomerCategoryID")
            .join(categories.select("CustomerCategoryID", "CustomerCategoryName"), "CustomerCategoryID"))
    return orders.select("OrderID", "LastEditedWhen", "CustomerID").join(dims, "CustomerID").select(
        F.col("OrderID").alias("order_id"), F.col("LastEditedWhen").alias("last_edited_when"),
        F.col("CustomerID").alias("customer_id"), F.col("CustomerName").alias("customer_name"),
        F.col("CustomerCategoryName").alias("customer_category_name"))


def referential_quarantine(customers: DataFrame, categories: DataFrame, cities: DataFrame,
                           orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows whose parent is missing (a null reference is missing too), one per
    offending row and reason, repeats kept."""
    def missing(child: DataFrame, fk: str, parent: DataFrame, pk: str, table: str, reason: str,
                own_id: str) -> DataFrame:
        keys = parent.select(F.col(pk).alias(fk))  # an anti-join needs no distinct keys
        return child.join(keys, fk, "left_anti").select(
            F.lit(table).alias("source_table"), F.lit(reason).alias("reason"),
            F.col(own_id).cast("long").alias("record_id"), F.col(fk).cast("long").alias("parent_id"))

    return (missing(customers, "CustomerCategoryID", categories, "CustomerCategoryID",
                    "trade_customers", "missing_category", "CustomerID")
            .unionByName(missing(customers, "DeliveryCityID", cities, "CityID",
                                 "trade_customers", "missing_city", "CustomerID"))
            .unionByName(missing(orders, "CustomerID", customers, "CustomerID",
                                 "trade_orders", "missing_customer", "OrderID"))
            .unionByName(missing(lines, "OrderID", orders, "OrderID",
                                 "trade_order_lines", "missing_order", "OrderLineID")))


def heavy_partition_keys(orders: DataFrame, phi: float = 0.01) -> DataFrame:
    """Partition keys (customer ids as text) holding at least ``phi`` of all rows.

    Counts are exact: one partial aggregation per key, and the total comes from
    the same aggregated result as a scalar subquery.
    """
    counts = orders.groupBy(id_text("CustomerID").alias("partition_key")).agg(
        F.count(F.lit(1)).alias("est_rows"))
    total = counts.select(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= F.lit(Decimal(str(phi))) * total)


def heavy_partition_keys_sketch(orders: DataFrame, phi: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Heavy partition keys from mergeable Misra-Gries summaries, in one pass.

    Each task keeps at most k = ceil(1 / epsilon) counters for its rows (Arrow
    batches counted with pandas), so the shuffle carries k rows per partition
    whatever the key cardinality. Summed summaries undercount a key by at most
    epsilon * N: every key holding phi * N rows is reported, none holding less
    than (phi - epsilon) * N is, and ``est_rows`` is within epsilon * N.
    """
    import math

    import pandas as pd

    k = math.ceil(1 / epsilon)

    def summarize(batches):
        counters: dict[str, int] = {}
        seen = 0
        for batch in batches:
            seen += len(batch)
            for key, n in batch["partition_key"].value_counts(dropna=False).items():
                counters[key] = counters.get(key, 0) + int(n)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: n - cut for key, n in counters.items() if n > cut}
        rows = [(key, n, 0) for key, n in counters.items()] + [(None, 0, seen)]
        yield pd.DataFrame(rows, columns=["partition_key", "est_rows", "n"]).astype(
            {"est_rows": "int64", "n": "int64"})

    keys = orders.select(id_text("CustomerID").alias("partition_key"))
    summaries = keys.mapInPandas(summarize, "partition_key string, est_rows long, n long")
    merged = summaries.groupBy("partition_key").agg(F.sum("est_rows").alias("est_rows"), F.sum("n").alias("n"))
    total = merged.select(F.sum("n")).scalar()
    return (merged.where(F.col("partition_key").isNotNull()
                         & (F.col("est_rows") >= F.lit(phi - epsilon) * total))
            .select("partition_key", "est_rows"))
