"""Loading extracts by a column catalog instead of by code.

A layout is a table with one row per file, record type and column: FileSource,
RecordType, ColumnName, DataType (String, Character, Integer, NUMERIC or Date), Length,
Precision, Scale, DefaultValue and IsNullable. Every extract is checked and converted as
the rows of its own file and type say, so a new file needs rows, not code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dictforge.operators.records import parse_yyyymmdd

FIELDS = "array<struct<column_name:string,occ_index:int,value:string,issue:string>>"
LAYOUT_KEYS = ["_file", "_type"]
# Whole numbers and numbers as they are written without a needless zero or sign.
WHOLE_NUMBER = r"^(0|-?[1-9][0-9]{0,17})$"
NUMBER = r"^(-?(0|[1-9][0-9]*)\.[0-9]+|0|-?[1-9][0-9]*)$"
TEXT_TYPES = ("String", "Character")


def layout_file(file_source: Column) -> Column:
    """The file whose layout an extract has: history files share that of the live file."""
    return F.regexp_replace(file_source, "_HIST$", "")


def layout_type(rectype: Column) -> Column:
    """The record type as layouts name it: without blanks around it, in upper case."""
    return F.upper(F.trim(F.coalesce(rectype, F.lit(""))))


def _specs(layout: DataFrame) -> DataFrame:
    """One row per file and record type with its columns by name; their number is
    bounded by the width of a record."""
    spec = F.struct("DataType", "Length", "Precision", "Scale", "DefaultValue", F.col("IsNullable") == "YES")
    return layout.groupBy(F.col("FileSource").alias("_file"), F.col("RecordType").alias("_type")).agg(
        F.map_from_entries(F.collect_set(F.struct("ColumnName", spec.cast(
            "struct<type:string,length:int,precision:int,scale:int,default:string,nullable:boolean>")))).alias("_specs"))


def _raw_fields(records: DataFrame) -> Column:
    """The fields that the layout names, as text: one entry each, and one per element of a list."""
    def entry(name: Column, index: Column, raw: Column, spec: Column) -> Column:
        return F.struct(name.alias("name"), index.cast("int").alias("index"), raw.cast("string").alias("raw"),
                        spec.alias("spec"))

    def entries(field: T.StructField) -> Column:
        name, value = F.lit(field.name), F.col(f"`{field.name}`")
        spec = F.try_element_at("_specs", name)
        if isinstance(field.dataType, T.ArrayType):
            fields = F.transform(F.coalesce(value, F.array().cast(field.dataType)), lambda x, i: entry(name, i, x, spec))
        else:
            fields = F.array(entry(name, F.lit(None), value, spec))
        return F.when(spec.isNotNull(), fields).otherwise(F.filter(fields, lambda x: F.lit(False)))

    parts = [entries(field) for field in records.schema]
    unknown = F.filter(F.map_entries("_specs"), lambda e: ~e["key"].isin(records.columns))
    parts.append(F.transform(unknown, lambda e: entry(e["key"], F.lit(None), F.lit(None), e["value"])))
    return F.concat(*parts)


def _with_value(f: Column) -> Column:
    """The converted value of one field: null where it can't be converted without loss."""
    text, spec = f["text"], f["spec"]
    bare = F.btrim(text)
    is_number = bare.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    whole, fraction = F.regexp_extract(bare, r"^[+-]?0*([0-9]*)", 1), F.regexp_extract(bare, r"\.([0-9]*?)0*$", 1)
    sign = F.when(bare.startswith("-") & (F.concat(whole, fraction) != ""), "-").otherwise("")
    integer = F.concat(sign, F.when(whole == "", "0").otherwise(whole))
    numeric = F.concat(integer, F.when(spec["scale"] > 0, F.concat(F.lit("."), F.rpad(fraction, spec["scale"], F.lit("0"))))
                       .otherwise(""))
    value = (F.when(spec["type"] == "Integer", F.when(is_number & (fraction == ""), integer))
             .when(spec["type"] == "NUMERIC", F.when(is_number & (F.length(fraction) <= spec["scale"])
                                                    & (F.length(whole) <= spec["precision"] - spec["scale"]), numeric))
             .when(spec["type"] == "Date", parse_yyyymmdd(text).cast("string"))
             .otherwise(text))
    return F.struct(f["name"].alias("name"), f["index"].alias("index"), text.alias("text"), value.alias("value"), spec.alias("spec"))


def _checked(f: Column) -> Column:
    spec, empty = f["spec"], f["text"].isNull() | (f["text"] == "")
    issue = (F.when(empty, F.when(~spec["nullable"], "missing"))
             .when(f["value"].isNull(), "invalid")
             .when(spec["type"].isin(*TEXT_TYPES) & (spec["length"] >= 0) & (F.length(f["value"]) > spec["length"]), "too_long"))
    value = F.when(~(empty & ~spec["nullable"]), f["value"])
    return F.struct(f["name"].alias("column_name"), f["index"].alias("occ_index"), value.alias("value"), issue.alias("issue"))


def conform_by_layout(records: DataFrame, layout: DataFrame, file_column: str = "FileSource",
                      type_column: str = "RECTYPE") -> DataFrame:
    """``records`` with ``fields``: what each column of its layout holds after conversion.

    A field is (column_name, occ_index, value, issue). A list gives a field for each
    element, numbered from 0; other fields have no index. Null and empty texts become the
    default first. Issues: ``missing``, a required value is empty; ``invalid``, the value
    doesn't convert without loss; ``too_long``, the text is kept though it exceeds its
    length. A column that the records lack counts as null. A record without a layout has
    the single issue ``no_layout``.
    """
    fields = F.transform(_raw_fields(records), lambda f: F.struct(
        f["name"].alias("name"), f["index"].alias("index"), f["spec"].alias("spec"),
        F.when(f["raw"].isNull() | (f["raw"] == ""), f["spec"]["default"]).otherwise(f["raw"]).alias("text")))
    no_layout = F.array(F.struct(F.lit(None), F.lit(None), F.lit(None), F.lit("no_layout"))).cast(FIELDS)
    keyed = records.withColumns({"_file": layout_file(F.col(file_column)), "_type": layout_type(F.col(type_column))})
    return (keyed.join(_specs(layout), LAYOUT_KEYS, "left")
            .withColumn("fields", F.when(F.col("_specs").isNull(), no_layout)
                        .otherwise(F.transform(F.transform(fields, _with_value), _checked).cast(FIELDS)))
            .select(*records.columns, "fields"))


def derive_layouts(records: DataFrame, fields: list[str], file_column: str = "FileSource",
                   type_column: str = "RECTYPE") -> DataFrame:
    """A layout of ``fields`` for every file and record type, from the values themselves:
    the narrowest type that holds them all, their greatest length or digits, and whether
    any is missing. Loading the same records by it finds nothing wrong."""
    def values(name: str) -> Column:
        if isinstance(records.schema[name].dataType, T.ArrayType):
            return F.col(name).cast("array<string>")
        return F.array(F.col(name).cast("string"))

    cells = records.select(layout_file(F.col(file_column)).alias("FileSource"), layout_type(F.col(type_column)).alias("RecordType"),
                           F.inline(F.array(*[F.struct(F.lit(f).alias("ColumnName"), values(f).alias("values")) for f in fields]))) \
        .select("FileSource", "RecordType", "ColumnName", F.posexplode_outer("values").alias("at", "value"))
    filled = F.when(F.col("value") != "", F.col("value"))
    kind = (F.when(parse_yyyymmdd(filled).isNotNull(), 0).when(filled.rlike(WHOLE_NUMBER), 1)
            .when(filled.rlike(NUMBER), 2).when(filled.isNotNull(), 3))
    # Dates are whole numbers too, so that a column of both is one of whole numbers.
    fraction = F.length(F.regexp_extract(filled, r"\.([0-9]+)$", 1))
    whole = F.length(F.regexp_extract(filled, r"^-?([0-9]+)", 1))
    found = cells.groupBy("FileSource", "RecordType", "ColumnName").agg(
        F.max(kind).alias("kind"), F.max(F.length(filled)).alias("longest"), F.max(whole).alias("whole"), F.max(fraction).alias("fraction"),
        F.coalesce(F.bool_or(F.col("at").isNotNull() & filled.isNull()), F.lit(False)).alias("missing"))
    kind, is_numeric = F.coalesce("kind", F.lit(3)), F.coalesce(F.col("kind") == 2, F.lit(False))
    return found.select(
        "FileSource", "RecordType", "ColumnName",
        F.element_at(F.array(*map(F.lit, ("Date", "Integer", "NUMERIC", "String"))), kind + 1).alias("DataType"),
        F.when(kind == 3, F.coalesce("longest", F.lit(-1))).otherwise(-1).alias("Length"),
        F.when(is_numeric, F.col("whole") + F.col("fraction")).otherwise(0).alias("Precision"),
        F.when(is_numeric, F.col("fraction")).otherwise(0).alias("Scale"), F.lit(None).cast("string").alias("DefaultValue"),
        F.when(F.col("missing"), "YES").otherwise("NO").alias("IsNullable"))
