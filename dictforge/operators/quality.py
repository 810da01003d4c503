"""Dictionary quality checks and version comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def validation_flags(dd: DataFrame, rules: DataFrame) -> DataFrame:
    """(check_name, dd_id) for every dictionary row that would publish badly.

    - null_legacy_table: no staging table.
    - unknown_rule: a rule name that no conversion rule has.
    - repeated_row: an earlier row (smaller dd_id) equal in every other column.
    - type_conflict: same version, file, table and column with another type.
    - padded_name: staging column or environment with leading/trailing blanks.

    Group checks are aggregates (combined map-side, so a group of copies holding a
    third of the rows costs one row per task) joined back to the rows.
    """
    def flagged(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.lit(name).alias("check_name"), F.col("dd_id"))

    null_table = flagged(dd.where(F.col("LegacyTableName").isNull()), "null_legacy_table")

    known = rules.select(F.col("ConversionRule").alias("TranslationRule")).distinct()
    unknown = flagged(dd.where(F.col("TranslationRule").isNotNull())
                      .join(known, "TranslationRule", "left_anti"), "unknown_rule")

    payload = [c for c in dd.columns if c != "dd_id"]
    row = F.struct(*payload)
    firsts = (dd.groupBy(row.alias("_row")).agg(F.min("dd_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1))
    copies = dd.withColumn("_row", row)
    repeated = flagged(copies.join(firsts, copies["_row"].eqNullSafe(firsts["_row"]))
                       .where(F.col("dd_id") > F.col("_first")), "repeated_row")

    ident = ["VersionNumber", "FileSource", "TableName", "ColumnName"]
    conflicts = (dd.groupBy(*ident).agg(F.countDistinct(F.upper("SqlType")).alias("_types"))
                 .where(F.col("_types") > 1).drop("_types"))
    conflict = flagged(dd.where(F.col("SqlType").isNotNull()).join(conflicts, ident, "left_semi"),
                       "type_conflict")

    padded = flagged(dd.where((F.col("LegacyColumnName") != F.trim("LegacyColumnName"))
                              | (F.col("SourceEnvironment") != F.trim("SourceEnvironment"))), "padded_name")

    return null_table.unionByName(unknown).unionByName(repeated).unionByName(conflict).unionByName(padded)


def version_diff(dd: DataFrame, a: int, b: int) -> DataFrame:
    """Columns added, removed or changed in type between versions ``a`` and ``b``.

    A column is (file, table, column); its type set is the distinct upper-cased
    warehouse types of its rows in a version, listed sorted and comma-joined.
    """
    ident = ["FileSource", "TableName", "ColumnName"]

    def types_of(v: int, out: str) -> DataFrame:
        return (dd.where(F.col("VersionNumber") == F.lit(int(v)))
                .groupBy(*ident)
                .agg(F.array_sort(F.collect_set(F.upper("MfdEasyDataType"))).alias(out)))

    ta, tb = types_of(a, "_a"), types_of(b, "_b")
    joined = ta.join(tb, ident, "full_outer")
    status = (F.when(F.col("_a").isNull(), F.lit("added"))
              .when(F.col("_b").isNull(), F.lit("removed"))
              .when(F.col("_a") != F.col("_b"), F.lit("changed")))

    def listing(c: str):
        return F.when(F.size(F.col(c)) > 0, F.array_join(F.col(c), ","))

    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
            .select(F.col("FileSource").alias("file_source"), F.col("TableName").alias("table_name"),
                    F.col("ColumnName").alias("column_name"), "status",
                    listing("_a").alias("type_a"), listing("_b").alias("type_b")))


def rule_usage(dd: DataFrame, rules: DataFrame) -> DataFrame:
    """Every rule name known to the rules table or named by the dictionary, with
    the dictionary rows and versions that name it and a status: 'unused' (never
    named), 'unknown' (named but not a rule), 'inactive' (named, switched off) or
    'active'. The dictionary side is aggregated per rule name before the join."""
    named = (dd.where(F.col("TranslationRule").isNotNull())
             .groupBy(F.col("TranslationRule").alias("rule"))
             .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("VersionNumber").alias("versions")))
    known = rules.select(F.col("ConversionRule").alias("rule"), F.col("IsActive").cast("int").alias("is_active"),
                         F.lit(True).alias("_known"))
    joined = known.join(named, "rule", "full_outer")
    status = (F.when(F.col("rows").isNull(), F.lit("unused"))
              .when(F.col("_known").isNull(), F.lit("unknown"))
              .when(F.col("is_active") == 1, F.lit("active"))
              .otherwise(F.lit("inactive")))
    return joined.select("rule", "is_active", F.coalesce("rows", F.lit(0)).alias("rows"),
                         F.coalesce("versions", F.lit(0)).alias("versions"), status.alias("status"))


def table_changes(dd: DataFrame, a: int, b: int) -> DataFrame:
    """Warehouse tables that differ between versions ``a`` and ``b``: new, dropped or
    altered, with the columns added, removed and of other types. Repeated rows of the
    dictionary don't count twice."""
    def types(v: int) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("VersionNumber") == v, F.upper("MfdEasyDataType"))))

    columns = dd.where(F.col("VersionNumber").isin(int(a), int(b))).groupBy("FileSource", "TableName", "ColumnName").agg(
        F.bool_or(F.col("VersionNumber") == int(a)).alias("in_a"), F.bool_or(F.col("VersionNumber") == int(b)).alias("in_b"),
        (types(int(a)) != types(int(b))).alias("other"))

    def number(condition: Column) -> Column:
        return F.sum(condition.cast("long"))

    tables = columns.groupBy(F.col("FileSource").alias("file_source"), F.col("TableName").alias("table_name")).agg(
        F.bool_or("in_a").alias("in_a"), F.bool_or("in_b").alias("in_b"),
        number(~F.col("in_a")).alias("added"), number(~F.col("in_b")).alias("removed"),
        number(F.col("in_a") & F.col("in_b") & F.col("other")).alias("retyped"))
    return tables.where(F.col("added") + F.col("removed") + F.col("retyped") > 0).select(
        "file_source", "table_name", F.when(~F.col("in_a"), "new").when(~F.col("in_b"), "dropped").otherwise("altered").alias("change"),
        "added", "removed", "retyped")
