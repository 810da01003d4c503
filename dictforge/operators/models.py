"""Record models and staging layouts derived from the published dictionary.

Every function handles all files of a version in one plan; per-file facts are
aggregates keyed by file (or file and table), never a loop over files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dictforge.functions.keys import NO_RECTYPE, accessor_name, java_name
from dictforge.functions.types import record_value_type, stage_type
from dictforge.operators.dictionary import HISTORY_DATE_COLUMNS, SYSTEM_COLUMNS

REOCCUR = "_REOCCUR"


def live_columns(dw: DataFrame) -> DataFrame:
    """Warehouse column entities without history rows."""
    return dw.where(F.coalesce(F.col("is_history_table") != "Y", F.lit(True)))


def distinct_columns(dw: DataFrame) -> DataFrame:
    """One descriptor per (file, column name) of live, non-system columns.

    The type comes from the row with the smallest row key (ties broken by type,
    length and places); the column repeats if any of its rows repeats.
    """
    rows = live_columns(dw).where(~F.col("column_name").isin(*SYSTEM_COLUMNS))
    first = F.min(F.struct("row_key", "sql_type", "column_length", "decimal_places"))
    return (rows.groupBy("file_source", "column_name")
            .agg(first.alias("_f"), F.max((F.col("occurence_flag") == 1).cast("int")).alias("_occ"))
            .select("file_source", "column_name", F.col("_f.sql_type").alias("data_type"),
                    F.col("_f.column_length").alias("column_length"),
                    F.col("_f.decimal_places").alias("decimal_places"),
                    F.when(F.col("_occ") == 1, "Y").otherwise("N").alias("occurs")))


def map_record_types(columns: DataFrame) -> DataFrame:
    return columns.withColumn(
        "value_type", record_value_type("data_type", "column_length", "decimal_places"))


def record_model(dw: DataFrame) -> DataFrame:
    """Column descriptors with value types and program identifiers."""
    typed = map_record_types(distinct_columns(dw))
    return typed.select("file_source", "column_name", "data_type", "occurs", "value_type",
                        java_name("column_name").alias("java_name"),
                        accessor_name("column_name").alias("accessor_name"))


def widen_column_types(dw: DataFrame) -> DataFrame:
    """DATE, TIME and CHAR become VARCHAR where a same-named column of the file is VARCHAR."""
    t = F.upper(F.col("sql_type"))
    has_varchar = (dw.groupBy(F.col("file_source").alias("_f"), F.col("column_name").alias("_c"))
                   .agg(F.max((t == "VARCHAR").cast("int")).alias("_vc")))
    joined = dw.join(has_varchar, (dw["file_source"] == has_varchar["_f"])
                     & (dw["column_name"] == has_varchar["_c"]), "left")
    return joined.select(
        "row_key", "file_source", "column_name", "sql_type",
        F.when(t.isin("DATE", "TIME", "CHAR") & (F.col("_vc") == 1), F.lit("VARCHAR"))
        .otherwise(t).alias("widened_type"))


def table_profiles(dw: DataFrame) -> DataFrame:
    """One profile per live base table (not ending '_REOCCUR').

    Table facts (record type of the first row in key order, history group) are an
    aggregate per table; child existence, tag and discriminator flags are
    aggregates per file, joined back.
    """
    rows = live_columns(dw)
    base = (rows.where(~F.col("table_name").endswith(REOCCUR))
            .groupBy("file_source", "table_name")
            .agg(F.min_by("record_type", "row_key").alias("record_type"),
                 F.max((F.col("has_history_group") == "Y").cast("int")).alias("_hist")))
    children = (rows.where(F.col("table_name").endswith(REOCCUR))
                .select("file_source", F.expr("substring(table_name, 1, length(table_name) - 8)").alias("table_name"))
                .distinct().withColumn("_reoccur", F.lit(1)))
    files = rows.groupBy("file_source").agg(
        F.max((F.col("column_name") == F.concat(F.col("file_source"), F.lit("_TAG"))).cast("int")).alias("_tag"),
        F.max((F.col("column_name") == "RECTYPE").cast("int")).alias("_rt"))

    def yn(c: str):
        return F.when(F.col(c) == 1, "Y").otherwise("N")

    return (base.join(children, ["file_source", "table_name"], "left")
            .join(files, "file_source", "left")
            .select("file_source", "table_name", "record_type", yn("_reoccur").alias("has_reoccur"),
                    yn("_hist").alias("has_history"), yn("_tag").alias("has_tag"),
                    yn("_rt").alias("has_rectype")))


def field_routing_map(dw: DataFrame, profiles: DataFrame) -> DataFrame:
    """Routes from (record type, column) of a file to the live table and, for files
    with a history group, to the history table, base or child."""
    rows = (live_columns(dw).select("file_source", "record_type", "column_name", "table_name").distinct())
    hist_files = (profiles.where(F.col("has_history") == "Y").select("file_source").distinct()
                  .withColumn("_h", F.lit(True)))
    k = F.when(F.col("record_type") == NO_RECTYPE, F.lit("")).otherwise(F.col("record_type"))
    repeats = F.col("table_name").endswith(REOCCUR)
    base = F.when(repeats, F.expr("substring(table_name, 1, length(table_name) - 8)")).otherwise(F.col("table_name"))
    live = F.struct(k.alias("route_key"), F.col("table_name").alias("target_table"))
    hist = F.struct(F.when(k == "", F.lit("HIST")).otherwise(F.concat(k, F.lit(".HIST"))).alias("route_key"),
                    F.concat(base, F.lit("_HIST"), F.when(repeats, F.lit(REOCCUR)).otherwise(F.lit("")))
                    .alias("target_table"))
    routes = F.when(F.col("_h"), F.array(live, hist)).otherwise(F.array(live))
    out = rows.join(hist_files, "file_source", "left").select(
        "file_source", "column_name", F.when(repeats, "Y").otherwise("N").alias("repeats"),
        F.explode(routes).alias("_r"))
    return out.select("file_source", F.col("_r.route_key").alias("route_key"), "column_name",
                      F.col("_r.target_table").alias("target_table"), "repeats")


# Columns a staging layout never lists among its payload columns (exact names).
LAYOUT_EXCLUDED = SYSTEM_COLUMNS + HISTORY_DATE_COLUMNS
# Envelope of every staging item: after the payload, in this order.
AUDIT_ENVELOPE = [("SOURCEDELETED", "Boolean", None, None, None),
                  ("Create_TS", "Datetime", None, 7, None),
                  ("Modify_TS", "Datetime", None, 7, None),
                  ("Modify_ID", "String", 20, None, None)]
LAYOUT_FIELDS = ["column_name", "data_type", "length", "precision", "scale", "is_base64"]


def _layout_entry(name, data_type, length=None, precision=None, scale=None, is_base64=0):
    def lit(v, t):
        return F.lit(v).cast(t)
    name_col = F.lit(name) if isinstance(name, str) else name
    return F.struct(name_col.alias("column_name"), lit(data_type, "string").alias("data_type"),
                    lit(length, "int").alias("length"), lit(precision, "int").alias("precision"),
                    lit(scale, "int").alias("scale"), lit(is_base64, "int").alias("is_base64"))


def file_of_entity() -> Column:
    """File of a stage entity: its row key without the version before it and the table
    and column names after it, any of which may hold the separator."""
    key, start = F.col("row_key"), F.instr("row_key", "-") + 1
    rest = F.length("stage_table_name") + F.length("stage_column_name") + 2
    return F.substring(key, start, F.length(key) - start + 1 - rest)


def stage_layout(active: DataFrame, stage: DataFrame) -> DataFrame:
    """Staging layout of each active file: one item for each of its staging tables.

    An item lists the record key (``<file>_RECORD_KEY`` in a child, a repeating table),
    the extract stamp, the file's discriminator, its payload columns by name (DATE and
    TIME renamed DATE_R and TIME_R), then the audit envelope. ``active`` holds
    (file_source, rectype); of several discriminators the greatest counts, and 'No
    Rectype' is none. ``stage`` holds stage entities; of several for one column the one
    of the greatest sequence number counts. A child without payload columns is left out.
    An item's columns are gathered into one sorted array, bounded by the width of a
    record layout, and exploded with their positions.
    """
    files = active.groupBy("file_source").agg(
        F.max(F.when(F.col("rectype") != NO_RECTYPE, F.col("rectype"))).alias("_disc"))
    name = F.col("stage_column_name")
    is_payload = ~name.endswith("RECORD_KEY") & ~name.isin(*LAYOUT_EXCLUDED)
    st = stage_type(F.upper(F.col("stage_easy_data_type")))
    renamed = F.when(name.isin("DATE", "TIME"), F.concat(name, F.lit("_R"))).otherwise(name)
    entry = (_layout_entry(renamed, None).withField("data_type", st["data_type"])
             .withField("length", st["length"]).withField("precision", st["precision"])
             .withField("scale", st["scale"]).withField("is_base64", F.col("is_base64").cast("int")))
    columns = stage.select(file_of_entity().alias("file_source"), F.col("stage_table_name").alias("item_name"),
                           name.alias("_sort"), F.struct("sequence_number", is_payload.alias("payload"), entry.alias("entry"))
                           .alias("_column"))
    columns = columns.groupBy("file_source", "item_name", "_sort").agg(F.max("_column").alias("_column"))
    items = columns.groupBy("file_source", "item_name").agg(
        F.array_sort(F.collect_list(F.when(F.col("_column.payload"), F.struct("_sort", "_column.entry")))).alias("_items")) \
        .join(files, "file_source").withColumn("is_child", F.col("item_name").endswith(REOCCUR)) \
        .where(~F.col("is_child") | (F.size("_items") > 0))
    key_name = F.when(F.col("is_child"), F.concat(F.col("file_source"), F.lit("_RECORD_KEY"))).otherwise(F.lit("RECORD_KEY"))
    head = F.array(_layout_entry(key_name, "NUMERIC", None, 30, 0), _layout_entry("DTS_DTTMSP", "Integer"))
    disc = F.transform(F.array_compact(F.array("_disc")), lambda d: _layout_entry(d, "String", 255))
    tail = F.array(*[_layout_entry(*e) for e in AUDIT_ENVELOPE])
    layout = items.select("file_source", "item_name", "is_child", F.posexplode(
        F.concat(head, disc, F.transform("_items", lambda x: x["entry"]), tail)).alias("_pos", "_c"))
    return layout.select("file_source", "item_name", "is_child", (F.col("_pos") + 1).cast("int").alias("position"),
                         *[F.col(f"_c.{f}").alias(f) for f in LAYOUT_FIELDS])
