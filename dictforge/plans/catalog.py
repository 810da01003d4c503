"""Catalog harvesting jobs: every table's columns in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dictforge.operators import catalog as ops
from dictforge.session import new_run_folder
from dictforge.sources.entity_store import EntityStore
from dictforge.sources.tables import Tables


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).catalog_columns


def catalog_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """User tables of the catalog with their schema, temporal history tables left out."""
    return ops.catalog_tables(_catalog(spark, base_dir))


def catalog_columns_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned column descriptors of every listed table."""
    return ops.clean_columns(_catalog(spark, base_dir))


def map_catalog_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The logical layout type of every cleaned catalog column."""
    return ops.map_catalog_types(ops.clean_columns(_catalog(spark, base_dir))).select(
        "object_id", "column_id", "data_type", "logical_type")


def harvest_catalog_schemas(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Harvest and store the layouts of all user tables as one table."""
    store = EntityStore(spark, store_root or new_run_folder(spark, "harvest_catalog"))
    store.write("layouts", ops.harvest_layouts(_catalog(spark, base_dir)),
                cluster_by=("schema_name", "table_name", "column_id"))
    return store.read("layouts")


def catalog_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-table names present in more than one schema."""
    return ops.name_collisions(_catalog(spark, base_dir))
