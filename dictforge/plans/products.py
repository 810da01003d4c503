"""Jobs that nest tables by a declared hierarchy, such as that of the products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dictforge.operators.declared_hierarchy import Level, left_out, nest_levels
from dictforge.session import new_run_folder
from dictforge.sources.entity_store import EntityStore
from dictforge.sources.tables import Tables

PRODUCT_LEVELS = (
    Level("product_categories", "ProductCategoryID", {"ProductCategoryID": "product_category_id", "Name": "name"}),
    Level("product_subcategories", "ProductSubcategoryID",
          {"ProductSubcategoryID": "product_subcategory_id", "Name": "name"}, "ProductCategoryID", "subcategories"),
    Level("products", "ProductID",
          {"ProductID": "product_id", "Name": "name", "ProductNumber": "product_number", "ListPrice": "list_price"},
          "ProductSubcategoryID", "products"),
)


def nest_declared_hierarchy(spark: SparkSession, base_dir: str, levels: tuple[Level, ...] = PRODUCT_LEVELS,
                            store_root: str | None = None) -> DataFrame:
    """One record per row of the top table, holding all levels below it.

    Rows without a parent, and all below them, are written to the table ``left_out`` with
    their level.
    """
    tables, levels = Tables(spark, base_dir), list(levels)
    rows = [getattr(tables, level.table) for level in levels]
    store = EntityStore(spark, store_root or new_run_folder(spark, "declared_hierarchy"))
    store.write("left_out", left_out(rows, levels), cluster_by=("level", "row_key"))
    return nest_levels(rows, levels)
