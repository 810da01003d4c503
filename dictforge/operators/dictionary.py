"""Operators over the versioned data dictionary (``dict_columns`` and its lookups).

Group-wide facts (flags, sibling existence) are computed as aggregates joined
back to the rows rather than as unordered windows: the aggregate combines
map-side, and its result has one row per group, which adaptive execution
broadcasts when it is small, so a group holding a third of the rows never has
to fit into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dictforge.functions.keys import (NO_RECTYPE, NO_RECTYPE_VALUE, join_key, null_or_empty_to,
                                      pad3)

# Technical columns the record model never exposes (exact, case-sensitive names).
SYSTEM_COLUMNS = ("Create_TS", "Modify_ID", "Modify_TS", "OCCNO", "RowID", "PartitionKey",
                  "SOURCEDELETED", "DTS_DTTMSP", "HASH", "Distributed_KEY", "Modification_Count")
# History-table dates that the staging layout also leaves out.
HISTORY_DATE_COLUMNS = ("HistoryAsOfDate", "PurgeAfterDate")
# Columns that never become staging entities.
STAGE_EXCLUDED_COLUMNS = ("Modification_Count", "Distributed_KEY")


def of_version(dd: DataFrame, v: int | None) -> DataFrame:
    """Rows of version ``v``; all versions when ``v`` is None."""
    return dd if v is None else dd.where(F.col("VersionNumber") == F.lit(int(v)))


def rectype_or_default(c: str = "RecordType") -> Column:
    return null_or_empty_to(c, NO_RECTYPE)


def rectype_value_or_default(c: str = "RecordTypeTranslated") -> Column:
    return null_or_empty_to(c, NO_RECTYPE_VALUE)


# ---------------------------------------------------------------- filters


def filter_dictionary(dd: DataFrame, v: int, not_in=STAGE_EXCLUDED_COLUMNS,
                      not_like: str | None = "%RECORD_KEY") -> DataFrame:
    """Rows of version ``v`` with a staging table and column, the column not in
    ``not_in`` and not matching the SQL ``LIKE`` pattern ``not_like``."""
    cond = ((F.col("VersionNumber") == F.lit(int(v)))
            & F.col("LegacyTableName").isNotNull() & F.col("LegacyColumnName").isNotNull())
    if not_in:
        cond = cond & ~F.col("LegacyColumnName").isin(*not_in)
    if not_like:
        cond = cond & ~F.col("LegacyColumnName").like(not_like)
    return dd.where(cond)


def drop_system_columns(dd: DataFrame) -> DataFrame:
    """(dd_id, profile) for every row kept by each profile, in one scan.

    Record profile: live rows whose column is not a system column. Staging
    profile: rows whose staging column is neither a system column, nor a history
    date, nor a ``*RECORD_KEY`` key column.
    """
    record_ok = (F.col("IsHistoryTable") != "Y") & ~F.col("ColumnName").isin(*SYSTEM_COLUMNS)
    stage_ok = (~F.col("LegacyColumnName").isin(*SYSTEM_COLUMNS, *HISTORY_DATE_COLUMNS)
                & ~F.col("LegacyColumnName").endswith("RECORD_KEY"))
    profiles = F.filter(F.array(F.when(F.coalesce(record_ok, F.lit(False)), F.lit("record")),
                                F.when(F.coalesce(stage_ok, F.lit(False)), F.lit("stage"))),
                        lambda p: p.isNotNull())
    return dd.select("dd_id", F.explode(profiles).alias("profile"))


# ---------------------------------------------------------------- joins


def rule_function(dd: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``translation_rule``: the rule's function name, or 'No Rule'."""
    r = rules.select(F.col("ConversionRule").alias("_rule"), F.col("FunctionName").alias("_fn"))
    return (dd.join(r, dd["TranslationRule"] == r["_rule"], "left")
            .withColumn("translation_rule", F.coalesce(F.col("_fn"), F.lit("No Rule")))
            .drop("_rule", "_fn"))


def type_override(dd: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add ``java_data_type``: upper(override type) per matching override row (an
    override listed twice gives two rows), else upper(SqlType)."""
    o = overrides.select(F.col("Filesource").alias("_of"), F.col("ColumnName").alias("_oc"),
                         F.col("Datatype").alias("_ot"))
    return (dd.join(o, (dd["FileSource"] == o["_of"]) & (dd["ColumnName"] == o["_oc"]), "left")
            .withColumn("java_data_type",
                        F.upper(F.when(F.col("_of").isNotNull(), F.col("_ot")).otherwise(F.col("SqlType"))))
            .drop("_of", "_oc", "_ot"))


def lookup_with_default(dd: DataFrame, rules: DataFrame, overrides: DataFrame, v: int) -> DataFrame:
    rows = of_version(dd, v)
    return type_override(rule_function(rows, rules), overrides).select(
        "dd_id", "translation_rule", "java_data_type")


def history_twins(left: DataFrame, dd: DataFrame) -> DataFrame:
    """Left-join each row to its twins in the history file of the same version.

    Adds ``twin_dd_id`` and ``history_table_name``. A twin has the file name plus
    '_HIST', the same column, occurrence flag and version, and the same record type
    with null read as 'blank'; only rows of files with a history group look for one.
    Those one-sided conditions decide matching, never which left rows survive.
    """
    t = (dd.where(F.col("IsHistoryTable") == "Y")
         .select(F.col("dd_id").alias("twin_dd_id"), F.col("TableName").alias("history_table_name"),
                 F.col("FileSource").alias("_tf"), F.col("ColumnName").alias("_tc"),
                 F.col("OccurenceFlag").alias("_to"), F.col("VersionNumber").alias("_tv"),
                 F.coalesce(F.col("RecordType"), F.lit("blank")).alias("_tr")))
    cond = ((F.concat(left["FileSource"], F.lit("_HIST")) == t["_tf"])
            & (left["ColumnName"] == t["_tc"]) & (left["OccurenceFlag"] == t["_to"])
            & (left["VersionNumber"] == t["_tv"])
            & (F.coalesce(left["RecordType"], F.lit("blank")) == t["_tr"])
            & (left["HasHistoryGroup"] == F.lit("Y")))
    return left.join(t, cond, "left").drop("_tf", "_tc", "_to", "_tv", "_tr")


def history_twin_join(dd: DataFrame, v: int) -> DataFrame:
    return history_twins(of_version(dd, v), dd).select("dd_id", "twin_dd_id", "history_table_name")


def with_sibling_flag(rows: DataFrame, scope: DataFrame, out: str = "has_sibling") -> DataFrame:
    """Add ``out``: whether ``scope`` has a repeating row (OccurenceFlag = 1) with
    the same file and record type (null or empty read as 'No Rectype').

    The repeating side is reduced to distinct keys before the join, so a row is
    flagged once however many siblings exist.
    """
    sib = (scope.where(F.col("OccurenceFlag") == 1)
           .select(F.col("VersionNumber").alias("_sv"), F.col("FileSource").alias("_sf"),
                   rectype_or_default().alias("_srt"))
           .distinct().withColumn("_has", F.lit(True)))
    cond = ((rows["VersionNumber"] == sib["_sv"]) & (rows["FileSource"] == sib["_sf"])
            & (rectype_or_default() == sib["_srt"]))
    return (rows.join(sib, cond, "left")
            .withColumn(out, F.coalesce(F.col("_has"), F.lit(False)))
            .drop("_sv", "_sf", "_srt", "_has"))


def sibling_exists_join(dd: DataFrame, v: int) -> DataFrame:
    scope = of_version(dd, v)
    rows = scope.where(F.col("OccurenceFlag") == 0)
    return with_sibling_flag(rows, scope).select("dd_id", "has_sibling")


def with_group_flags(rows: DataFrame) -> DataFrame:
    """Add the three group-wide Y/N flags of a file and record type.

    rectype_reoccur_yn: some row of the same version, file and record type (null
    and empty are separate groups) has a table ending 'REOCCUR'. stage_reoccur_yn:
    some row of the same version and file has a staging table ending 'REOCCUR'.
    is_memory_optimized: some row of the file and record type is memory-optimised.
    """
    def yn(c: Column) -> Column:
        return F.when(F.max(F.coalesce(c, F.lit(False)).cast("int")) == 1, "Y").otherwise("N")

    g1 = (rows.groupBy(F.col("VersionNumber").alias("_v1"), F.col("FileSource").alias("_f1"),
                       F.col("RecordType").alias("_r1"))
          .agg(yn(F.col("TableName").endswith("REOCCUR")).alias("rectype_reoccur_yn"),
               yn(F.col("IsMemoryOptimized") == 1).alias("is_memory_optimized")))
    g2 = (rows.groupBy(F.col("VersionNumber").alias("_v2"), F.col("FileSource").alias("_f2"))
          .agg(yn(F.col("LegacyTableName").endswith("REOCCUR")).alias("stage_reoccur_yn")))
    out = rows.join(g1, (rows["VersionNumber"] == g1["_v1"]) & (rows["FileSource"] == g1["_f1"])
                    & rows["RecordType"].eqNullSafe(g1["_r1"]), "left")
    out = out.join(g2, (out["VersionNumber"] == g2["_v2"]) & (out["FileSource"] == g2["_f2"]), "left")
    return out.drop("_v1", "_f1", "_r1", "_v2", "_f2")


def partition_flags(dd: DataFrame, v: int, source_env: str = "MAIN") -> DataFrame:
    rows = of_version(dd, v).where(F.col("SourceEnvironment") == F.lit(source_env))
    return with_group_flags(rows).select("dd_id", "rectype_reoccur_yn", "stage_reoccur_yn",
                                         "is_memory_optimized")


# ---------------------------------------------------------------- small projections


def distinct_by_expressions(dd: DataFrame, v: int) -> DataFrame:
    return (of_version(dd, v)
            .select(F.col("FileSource").alias("file_source"),
                    rectype_value_or_default().alias("rectype_value"))
            .distinct())


def combination_counts(df: DataFrame, cols: list[str], names: list[str] | None = None) -> DataFrame:
    """Row count per combination of ``cols``; rows with a null in any of them are dropped."""
    names = names or cols
    kept = df.dropna(subset=cols)
    return kept.groupBy(*[F.col(c).alias(n) for c, n in zip(cols, names)]).agg(
        F.count(F.lit(1)).alias("count"))


def union_branches(dd: DataFrame, v: int) -> DataFrame:
    """Live then history (file, column) lists of a version, duplicates kept."""
    rows = of_version(dd, v)
    live = rows.where(F.col("IsHistoryTable") == "N").select(
        F.lit("live").alias("branch"), F.col("FileSource").alias("file_source"),
        F.col("ColumnName").alias("column_name"))
    hist = rows.where(F.col("IsHistoryTable") == "Y").select(
        F.lit("history").alias("branch"), F.col("FileSource").alias("file_source"),
        F.col("ColumnName").alias("column_name"))
    return live.unionByName(hist)


def highest_version(dd: DataFrame) -> DataFrame:
    return dd.agg(F.max(F.col("VersionNumber")).cast("int").alias("highest_version"))


# ---------------------------------------------------------------- entity builders


def source_entities(dd: DataFrame, tables: DataFrame, rectypes: DataFrame, selected: Column,
                    partition_key: str, with_branch: bool = False) -> DataFrame:
    """Files of the selected dictionary rows with their discriminator column.

    Live files (a selected row with IsHistoryTable 'N') take each discriminator
    named for a staging table of their selected rows, or 'No Rectype' for a table
    without one; a file without a known table is absent. History files take
    'RECTYPE' when any history row of the file, in any version, has a record type
    (empty text included), else 'No Rectype'.

    Each side of these joins grows with the number of files, so they are merge joins: a
    broadcast would gather all files in the driver.
    """
    sel = dd.where(selected)
    live_files = sel.where(F.col("IsHistoryTable") == "N").select("FileSource").distinct()
    used = (sel.where(F.col("LegacyTableName").isNotNull())
            .select("FileSource", "LegacyTableName").distinct())
    known = used.join(tables.select(F.col("Id"), F.col("TableName").alias("LegacyTableName")).hint("merge"),
                      "LegacyTableName")
    rt = rectypes.select(F.col("DataDictionaryTableId").alias("Id"), "RecTypeColumnName")
    discriminators = (known.join(rt.hint("merge"), "Id", "left")
                      .select("FileSource", F.coalesce("RecTypeColumnName", F.lit(NO_RECTYPE)).alias("rectype"))
                      .distinct())
    live = live_files.join(discriminators.hint("merge"), "FileSource").withColumn("_branch", F.lit("live"))

    hist_files = sel.where(F.col("IsHistoryTable") == "Y").select("FileSource").distinct()
    typed = (dd.where((F.col("IsHistoryTable") == "Y") & F.col("RecordType").isNotNull())
             .select("FileSource").distinct().withColumn("_typed", F.lit(True)))
    hist = (hist_files.join(typed.hint("merge"), "FileSource", "left")
            .select("FileSource", F.when(F.col("_typed"), F.lit("RECTYPE"))
                    .otherwise(F.lit(NO_RECTYPE)).alias("rectype"))
            .withColumn("_branch", F.lit("history")))
    out = live.unionByName(hist).select(
        F.lit(partition_key).alias("partition_key"), F.col("FileSource").alias("row_key"),
        "rectype", F.lit(True).alias("is_active"), "_branch")
    return out if with_branch else out.drop("_branch")


def source_entities_of_version(dd, tables, rectypes, v: int, env: str = "MAIN", with_branch=False):
    return source_entities(dd, tables, rectypes, F.col("VersionNumber") == F.lit(int(v)),
                           f"{env}-{int(v)}", with_branch)


def current_source_entities(dd, tables, rectypes, env: str = "MAIN"):
    """Source entities of the current rows, one per (row_key, rectype)."""
    return source_entities(dd, tables, rectypes, F.col("IsCurrent") == 1, env).distinct()


def active_sources(sources: DataFrame, pk: str, include_history: bool = False) -> DataFrame:
    rows = sources.where(F.col("is_active") & (F.col("partition_key") == F.lit(pk)))
    if not include_history:
        rows = rows.where(~F.col("row_key").endswith("_HIST"))
    return rows.select(F.col("row_key").alias("file_source"), "rectype")


def stage_entities(dd: DataFrame, v: int | None, env: str = "MAIN") -> DataFrame:
    """Distinct staging columns keyed version-file-table-column; ``v=None`` keys every
    version by its own number.

    ``sequence_number`` numbers the rows within (file, staging table) by column
    name, then the remaining attributes; the window is per staging table, whose
    size is bounded by the width of one record layout.
    """
    rows = of_version(dd, v).where(
        F.col("LegacyTableName").isNotNull() & F.col("LegacyColumnName").isNotNull()
        & ~F.col("LegacyColumnName").isin(*STAGE_EXCLUDED_COLUMNS))
    distinct = rows.select(
        join_key("VersionNumber", "FileSource", "LegacyTableName", "LegacyColumnName").alias("row_key"),
        F.col("FileSource").alias("_file"),
        F.col("LegacyTableName").alias("stage_table_name"),
        F.col("LegacyColumnName").alias("stage_column_name"),
        F.upper("LegacyEasyDataType").alias("stage_easy_data_type"),
        F.col("IsBase64").alias("is_base64"), F.col("IsHistoryTable").alias("is_history"),
        F.col("MfdSchemaName").alias("mfd_schema_name"),
        F.col("VersionNumber").alias("_v")).distinct()
    w = Window.partitionBy("_v", "_file", "stage_table_name").orderBy(
        F.col("stage_column_name").asc_nulls_first(), F.col("stage_easy_data_type").asc_nulls_first(),
        F.col("is_base64").asc_nulls_first(), F.col("is_history").asc_nulls_first(),
        F.col("mfd_schema_name").asc_nulls_first(), F.col("row_key"))
    return distinct.select(
        F.lit(env).alias("partition_key"), "row_key", F.lit("Legacy").alias("schema_name"),
        "stage_table_name", "stage_column_name", "stage_easy_data_type", "is_base64", "is_history",
        "mfd_schema_name", F.row_number().over(w).cast("int").alias("sequence_number"))


def stage_single_table_entities(dd: DataFrame, v: int, env: str = "MAIN") -> DataFrame:
    """One staging entity per dictionary row, child tables folded into their base
    per translated record type ('NULL' when there is none)."""
    rows = of_version(dd, v).where(
        F.col("LegacyColumnName").isNotNull() & ~F.col("LegacyColumnName").isin(*STAGE_EXCLUDED_COLUMNS)
        & ~F.col("LegacyColumnName").like("%RECORD_KEY"))
    rt = null_or_empty_to("RecordTypeTranslated", "NULL")
    table = F.concat(F.coalesce(F.replace(F.col("LegacyTableName"), F.lit("_REOCCUR"), F.lit("")), F.lit("")),
                     F.lit("_"), rt)
    return rows.select(
        F.lit(env).alias("partition_key"),
        join_key("VersionNumber", "FileSource", table, "LegacyColumnName").alias("row_key"),
        F.col("FileSource").alias("file_source"), F.lit("Legacy").alias("schema_name"),
        rt.alias("record_type"), table.alias("stage_table_name"),
        F.col("LegacyColumnName").alias("stage_column_name"),
        F.upper("LegacyEasyDataType").alias("stage_easy_data_type"),
        F.col("SequenceNumber").alias("sequence_number"), F.col("IsBase64").alias("is_base64"))


DW_COLUMNS = ["partition_key", "row_key", "file_source", "record_type", "table_name", "column_name",
              "dw_easy_data_type", "translation_rule", "stage_table_name", "rectype_reoccur_yn",
              "stage_reoccur_yn", "stage_column_name", "sequence_number", "is_memory_optimized",
              "dw_schema_name", "has_history_group", "is_history_table", "history_table_name",
              "sql_type", "column_length", "decimal_places", "occurence_flag", "java_data_type"]


def dw_entities(dd: DataFrame, rules: DataFrame, overrides: DataFrame, v: int | None,
                env: str = "MAIN", source_env: str = "MAIN") -> DataFrame:
    """Warehouse column entities: one per base row, history twin and override.

    Base rows are those of version ``v`` (every version when None) in
    ``source_env``; group flags are computed over the base rows of each version.
    """
    base = of_version(dd, v).where(F.col("SourceEnvironment") == F.lit(source_env))
    rows = with_group_flags(base)
    rows = history_twins(rows, dd)
    rows = type_override(rule_function(rows, rules), overrides)
    return rows.select(
        F.lit(env).alias("partition_key"),
        join_key("VersionNumber", "FileSource", "TableName", pad3("SequenceNumber")).alias("row_key"),
        F.col("FileSource").alias("file_source"), rectype_or_default().alias("record_type"),
        F.col("TableName").alias("table_name"), F.col("ColumnName").alias("column_name"),
        F.upper("MfdEasyDataType").alias("dw_easy_data_type"), "translation_rule",
        F.col("LegacyTableName").alias("stage_table_name"), "rectype_reoccur_yn", "stage_reoccur_yn",
        F.col("LegacyColumnName").alias("stage_column_name"),
        F.col("SequenceNumber").alias("sequence_number"), "is_memory_optimized",
        F.col("MfdSchemaName").alias("dw_schema_name"), F.col("HasHistoryGroup").alias("has_history_group"),
        F.col("IsHistoryTable").alias("is_history_table"), "history_table_name",
        F.upper("SqlType").alias("sql_type"), F.col("ColumnLength").alias("column_length"),
        F.col("DecimalPlaces").alias("decimal_places"), F.col("OccurenceFlag").alias("occurence_flag"),
        "java_data_type")


def dw_sources(dd: DataFrame, v: int | None, env: str = "MAIN") -> DataFrame:
    """Distinct non-repeating warehouse tables per file and translated record type,
    flagged 1 when the file and record type also have repeating columns."""
    scope = of_version(dd, v)
    rows = with_sibling_flag(scope.where(F.col("OccurenceFlag") == 0), scope, "_sib")
    rv = rectype_value_or_default()
    return rows.select(
        F.lit(env).alias("partition_key"), join_key("VersionNumber", "FileSource", rv).alias("row_key"),
        rectype_or_default().alias("record_type"), rv.alias("rectype_value"),
        F.col("MfdSchemaName").alias("dw_schema_name"), F.col("_sib").cast("int").alias("dw_rectype_reoccur"),
        F.col("TableName").alias("table_name"), F.col("IsHistoryTable").alias("is_history_table"),
    ).distinct()


def conversion_rule_entities(rules: DataFrame, env: str = "MAIN") -> DataFrame:
    return rules.select(
        F.lit(env).alias("partition_key"), F.col("ConversionRule").alias("row_key"),
        F.col("FunctionName").alias("function_name"), F.col("RuleDescription").alias("rule_description"),
        F.col("IsActive").cast("int").alias("is_active"))


def list_versions(stage: DataFrame, env: str = "MAIN") -> DataFrame:
    """Distinct three-character version prefixes of the stage row keys (100-999 only)."""
    prefix = F.substring("row_key", 1, 3)
    return (stage.select(prefix.alias("row_key")).distinct()
            .withColumn("version", F.col("row_key").try_cast("int"))
            .where(F.col("version").between(100, 999))
            .select(F.lit(env).alias("partition_key"), "row_key", F.col("version").cast("int")))
