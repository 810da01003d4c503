"""Record-model and staging-layout jobs over the dictionary of one version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dictforge.functions.types import stage_type
from dictforge.operators import dictionary as dops
from dictforge.operators import models as ops
from dictforge.plans.dictionary import DEFAULT_ENV, DEFAULT_VERSION, publish_dictionary_version
from dictforge.session import new_run_folder
from dictforge.sources.entity_store import EntityStore
from dictforge.sources.tables import Tables


def _dw(spark: SparkSession, base_dir: str, v: int, env: str = DEFAULT_ENV) -> DataFrame:
    t = Tables(spark, base_dir)
    return dops.dw_entities(t.dict_columns, t.conversion_rules, t.type_overrides, v, env, "MAIN")


def distinct_columns(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION) -> DataFrame:
    """One descriptor per file and column of version ``v``'s live warehouse columns."""
    return ops.distinct_columns(_dw(spark, base_dir, v))


def map_record_types(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION) -> DataFrame:
    """Value type of each record-model column of version ``v``."""
    return ops.map_record_types(ops.distinct_columns(_dw(spark, base_dir, v)))


def widen_column_types(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION) -> DataFrame:
    """Date, time and char columns widened to varchar where a same-named column of the file is
    varchar."""
    return ops.widen_column_types(_dw(spark, base_dir, v))


def table_profiles(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION) -> DataFrame:
    """One profile per live base warehouse table of version ``v``."""
    return ops.table_profiles(_dw(spark, base_dir, v))


def field_routing_map(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION) -> DataFrame:
    """Live and history routes of each record type and column of version ``v``."""
    dw = _dw(spark, base_dir, v)
    return ops.field_routing_map(dw, ops.table_profiles(dw))


def derive_record_model(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION,
                        store_root: str | None = None) -> DataFrame:
    """Column model, table profiles and routing map of every file of a version,
    each written as one table for all files."""
    store = EntityStore(spark, store_root or new_run_folder(spark, "record_model"))
    dw = _dw(spark, base_dir, v).checkpoint()
    profiles = ops.table_profiles(dw)
    store.write("column_model", ops.record_model(dw), cluster_by=("file_source", "column_name"))
    store.write("table_profiles", profiles, cluster_by=("file_source", "table_name"))
    store.write("field_routing_map", ops.field_routing_map(dw, store.read("table_profiles")),
                cluster_by=("file_source", "route_key", "column_name"))
    return store.read("column_model")


def map_stage_types(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION,
                    env: str = DEFAULT_ENV) -> DataFrame:
    """Layout type, length, precision and scale of every stage entity of version ``v``."""
    stage = dops.stage_entities(Tables(spark, base_dir).dict_columns, v, env)
    st = stage_type(F.upper(F.col("stage_easy_data_type")))
    return stage.select("row_key", "stage_easy_data_type", st["data_type"].alias("data_type"),
                        st["length"].alias("length"), st["precision"].alias("precision"),
                        st["scale"].alias("scale"))


def _stage_layout(spark: SparkSession, base_dir: str, v: int, env: str, history: bool) -> DataFrame:
    t = Tables(spark, base_dir)
    dd = t.dict_columns
    sources = dops.source_entities_of_version(dd, t.dict_tables, t.dict_rectypes, v, env)
    active = dops.active_sources(sources, f"{env}-{int(v)}", include_history=history)
    if history:
        active = active.where(F.col("file_source").endswith("_HIST"))
    return ops.stage_layout(active, dops.stage_entities(dd, v, env))


def stage_layout(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION,
                 env: str = DEFAULT_ENV) -> DataFrame:
    """Staging layout of each active live file of version ``v``: base items and repeating child items."""
    return _stage_layout(spark, base_dir, v, env, history=False)


def stage_layout_history(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION,
                         env: str = DEFAULT_ENV, store_root: str | None = None) -> DataFrame:
    """Staging layout of each active history file of version ``v``, written as one table."""
    store = EntityStore(spark, store_root or new_run_folder(spark, "stage_layout_history"))
    store.write("stage_layout_history", _stage_layout(spark, base_dir, v, env, history=True), cluster_by=LAYOUT_KEYS)
    return store.read("stage_layout_history")


LAYOUT_KEYS = ("file_source", "item_name", "position")


def derive_stage_schemas(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION,
                         env: str = DEFAULT_ENV, store_root: str | None = None) -> DataFrame:
    """Staging layouts of all active live files, derived from the published source and
    stage entity tables (publishing those two first when the store lacks the version in
    this environment) and written as one layout table."""
    root = store_root or new_run_folder(spark, "stage_schemas")
    store = EntityStore(spark, root)
    of_version = (F.col("partition_key") == env) & F.col("row_key").startswith(f"{int(v)}-")
    if not (store.exists("sources") and store.exists("stage")) or store.read("stage").where(of_version).isEmpty():
        publish_dictionary_version(spark, base_dir, v, env, store_root=root, steps=("sources", "stage"))
        store.refresh()
    if not (store.exists("sources") and store.exists("stage")):  # the version has no rows
        return stage_layout(spark, base_dir, v, env)
    active = dops.active_sources(store.read("sources"), f"{env}-{int(v)}", include_history=False)
    store.write("stage_layout", ops.stage_layout(active, store.read("stage").where(of_version)), cluster_by=LAYOUT_KEYS)
    return store.read("stage_layout")


def stage_type_gaps(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION,
                    env: str = DEFAULT_ENV) -> DataFrame:
    """Staging types of version ``v`` that map to no layout type, with how many
    stage columns of each file carry them: what a migration must map by hand."""
    stage = dops.stage_entities(Tables(spark, base_dir).dict_columns, v, env)
    untyped = stage.where(stage_type(F.upper("stage_easy_data_type"))["data_type"].isNull())
    return (untyped.select(ops.file_of_entity().alias("file_source"), "stage_easy_data_type")
            .groupBy("file_source", "stage_easy_data_type").agg(F.count(F.lit(1)).alias("columns")))
