"""Workbook jobs: scan dictionary workbooks in a folder and import them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dictforge.functions.keys import version_from_path
from dictforge.session import new_run_folder
from dictforge.sources import workbook as wb
from dictforge.sources.entity_store import EntityStore


def readable(rows: DataFrame) -> DataFrame:
    """Rows of a workbook scan; the scan fails, naming the file, if one can't be read."""
    problem = F.concat_ws(": ", F.lit("unreadable workbook"), "file_name", "error")
    return rows.where(F.when(F.col("error").isNull(), True).otherwise(F.raise_error(problem).cast("boolean"))) \
        .drop("error")


def workbook_scan(spark: SparkSession, folder: str, sheet: str = wb.DICTIONARY_SHEET) -> DataFrame:
    """Rows of the named dictionary sheet of every workbook in ``folder``, header names as columns."""
    rows = wb.scan_named_sheet(wb.list_workbooks(spark, folder), sheet)
    return readable(rows)


def workbook_dictionary_scan(spark: SparkSession, folder: str, max_rows: int | None = None) -> DataFrame:
    """First-sheet rows of every workbook in ``folder``, 18 of the 22 columns named by position."""
    rows = wb.scan_first_sheet(wb.list_workbooks(spark, folder), max_rows)
    return readable(rows)


def workbook_source_entities(spark: SparkSession, folder: str, env: str = "MAIN") -> DataFrame:
    """Workbook dictionary rows as source entities, without deduplication."""
    return wb.workbook_source_entities(workbook_dictionary_scan(spark, folder), env)


def workbook_dictionary_import(spark: SparkSession, folder: str, env: str = "MAIN",
                               store_root: str | None = None) -> DataFrame:
    """Import every workbook of ``folder``: its version from the file name, its
    rows as source entities stored per version, and per-workbook counts. An
    unreadable workbook is reported with null rows rather than stopping the job."""
    store = EntityStore(spark, store_root or new_run_folder(spark, "workbook_import"))
    rows = wb.scan_first_sheet(wb.list_workbooks(spark, folder)).withColumn(
        "version", version_from_path("file_name")).checkpoint()
    entities = wb.workbook_source_entities(wb.whole_files(rows), env, keep=("version",))
    store.write("workbook_sources", entities, cluster_by=("partition_key", "row_key"), partition_by="version")
    summary = rows.groupBy("file_name", "version").agg(
        F.max(F.col("error").isNotNull().cast("int")).alias("_bad"),
        F.count("sheet_row").alias("_rows"), F.countDistinct("file").alias("_files"))
    return summary.select(
        "file_name", "version",
        F.when(F.col("_bad") == 1, F.lit(None)).otherwise(F.col("_rows")).cast("long").alias("rows"),
        F.when(F.col("_bad") == 1, F.lit(None)).otherwise(F.col("_files")).cast("long").alias("files"))


MAX_DIGITS = 38  # of a decimal column


def workbook_typed_import(spark: SparkSession, folder: str, sheet: str = wb.DICTIONARY_SHEET,
                          store_root: str | None = None) -> DataFrame:
    """Read the named sheet of all workbooks into one typed table, ``dictionary``.

    Each column gets the narrowest type that holds all its cells; numbers too long for a
    decimal column are stored as text. Returns each column with its type and its filled
    and blank cells. Columns without any filled cell are left out.
    """
    store = EntityStore(spark, store_root or new_run_folder(spark, "typed_import"))
    store.write("cells", wb.scan_cells(wb.list_workbooks(spark, folder), sheet), cluster_by=None)
    cells = readable(store.read("cells"))
    types = wb.column_types(cells).collect()  # a row per column of the sheet
    rows = cells.where("sheet_row > 0")

    def typed(column) -> Column:
        value = F.try_element_at("cells", F.lit(column.column_name))
        if column.data_type == "decimal":
            digits = column.whole + column.fraction
            value = value.cast(f"decimal({digits}, {column.fraction})") if digits <= MAX_DIGITS else value
        return value.cast(column.data_type).alias(column.column_name) if column.data_type == "bigint" \
            else value.alias(column.column_name)

    store.write("dictionary", rows.select("file_name", "sheet_row", *map(typed, types)), cluster_by=("file_name", "sheet_row"))
    total = sum(e["rows"] for e in store.current("dictionary").values())
    return spark.createDataFrame([(t.column_name, t.data_type, t.filled, total - t.filled) for t in types],
                                 "column_name string, data_type string, filled bigint, blank bigint")


IMPORTED = ["file_name", "version", "sheet_row", "file", "rectype", "table", "column", "seq", "stype", "len", "dec", "rule"]
BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def stream_workbook_import(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Add the workbooks that arrived in ``folder`` since the last call to the table in
    ``target``, and return the whole table.

    The folder is read as a stream whose checkpoint lies in ``target``, so each workbook
    is decoded once, and a run that stops goes on from its last complete batch without
    losing or repeating rows. Unreadable workbooks give no rows; see
    :func:`unreadable_workbooks`.
    """
    files = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("pathGlobFilter", "*.xlsx").load(folder)
    rows = wb.scan_first_sheet(files.select("path", "content")).withColumn("version", version_from_path("file_name"))
    query = rows.select(*IMPORTED, "error").writeStream.format("parquet").option("path", f"{target}/rows") \
        .option("checkpointLocation", f"{target}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    return wb.whole_files(_imported(spark, target)).select(*IMPORTED)


def unreadable_workbooks(spark: SparkSession, target: str) -> DataFrame:
    """The workbooks of a streamed import that could not be read, with the reason."""
    return _imported(spark, target).where("error is not null").groupBy("file_name").agg(F.min("error").alias("error"))


def _imported(spark: SparkSession, target: str) -> DataFrame:
    kinds = {"version": "int", "sheet_row": "int"}
    schema = ", ".join(f"`{c}` {kinds.get(c, 'string')}" for c in [*IMPORTED, "error"])
    try:
        return spark.read.schema(schema).parquet(f"{target}/rows")
    except AnalysisException as error:  # no workbook has arrived yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
