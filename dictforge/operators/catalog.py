"""Column catalogs: list user tables, clean column descriptors and map their
types, for all tables in one pass instead of one catalog query per table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dictforge.functions.types import catalog_logical_type

HISTORY_TABLE = "HISTORY_TABLE"


def catalog_tables(catalog: DataFrame) -> DataFrame:
    """One row per table (object_id) that is not a temporal history table, names
    right-trimmed. Tables are keyed by object id, so same-named tables in two
    schemas stay apart."""
    return (catalog.where(F.col("temporal_type_desc") != HISTORY_TABLE)
            .groupBy("object_id")
            .agg(F.min(F.rtrim("schema_name")).alias("schema_name"),
                 F.min(F.rtrim("table_name")).alias("table_name"),
                 F.min("temporal_type_desc").alias("temporal_type_desc")))


def clean_columns(catalog: DataFrame) -> DataFrame:
    """Column descriptors of the listed tables: trailing blanks removed, type and
    default upper-cased, and 'NONE' markers turned into nulls."""
    listed = catalog_tables(catalog).select("object_id")
    rows = catalog.join(listed, "object_id", "left_semi")
    default = F.upper(F.rtrim("column_default"))
    return rows.select(
        "object_id", F.rtrim("schema_name").alias("schema_name"), F.rtrim("table_name").alias("table_name"),
        "column_id", F.rtrim("column_name").alias("column_name"),
        F.upper(F.rtrim("data_type")).alias("data_type"), "precision", "max_length", "scale",
        F.when(default == "NONE", F.lit(None).cast("string")).otherwise(default).alias("column_default"),
        "is_nullable")


def map_catalog_types(clean: DataFrame) -> DataFrame:
    return clean.withColumn("logical_type", catalog_logical_type("data_type"))


def harvest_layouts(catalog: DataFrame) -> DataFrame:
    """The normalised layout of every user table, keyed (schema, table, column id)."""
    typed = map_catalog_types(clean_columns(catalog))
    return typed.select("schema_name", "table_name", "column_id", "column_name", "logical_type",
                        "max_length", "precision", "scale", "column_default",
                        (F.col("is_nullable") == "NO").alias("required"))


def name_collisions(catalog: DataFrame) -> DataFrame:
    """User-table names that exist in more than one schema, with the schemas
    (sorted, comma-joined). Keying such tables by name alone would merge them."""
    tables = catalog_tables(catalog)
    return (tables.groupBy("table_name")
            .agg(F.array_join(F.array_sort(F.collect_set("schema_name")), ",").alias("schemas"),
                 F.countDistinct("object_id").alias("tables"))
            .where(F.col("tables") > 1))
