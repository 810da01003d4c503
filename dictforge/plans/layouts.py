"""Jobs that load staging extracts as a column catalog declares them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dictforge.operators import layouts as ops
from dictforge.session import new_run_folder
from dictforge.sources.entity_store import EntityStore, clustered
from dictforge.sources.tables import Tables


def load_records_by_layout(spark: SparkSession, base_dir: str, layout: DataFrame | None = None,
                           store_root: str | None = None) -> DataFrame:
    """Convert and check every field of every extract as its layout declares.

    Extracts without any issue and quarantined ones are written to the table
    ``extracts``, each outcome in a folder of its own. ``layout`` is any catalog of the
    form of the staging columns, which are the default. Returns one row per field.
    """
    t = Tables(spark, base_dir)
    store = EntityStore(spark, store_root or new_run_folder(spark, "layout_load"))
    # Extracts are put in order before they are converted: afterwards, finding the ranges would convert them twice.
    records = clustered(t.legacy_records, ("FileSource", "RECORD_KEY"))
    loaded = ops.conform_by_layout(records, t.staging_columns if layout is None else layout).select(
        F.col("FileSource").alias("file_source"), F.col("RECORD_KEY").alias("record_key"), "fields",
        F.when(F.exists("fields", lambda f: f["issue"].isNotNull()), "quarantined").otherwise("conformed").alias("outcome"))
    store.write("extracts", loaded, cluster_by=None, partition_by="outcome")
    return store.read("extracts").select("file_source", "record_key", F.inline("fields"))


EXTRACT_FIELDS = ["ACCT_NAME", "AMT_0", "STATUS_CD", "DATE", "MEMO_TXT", "BLOB_B64", "OCC_QTY", "OCC_PRICE", "OCC_ITEM"]


def derive_extract_layouts(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Derive a layout for every file and record type from its extracts, and write them as
    a column catalog, ``layouts``, which :func:`load_records_by_layout` takes."""
    store = EntityStore(spark, store_root or new_run_folder(spark, "extract_layouts"))
    store.write("layouts", ops.derive_layouts(Tables(spark, base_dir).legacy_records, EXTRACT_FIELDS),
                cluster_by=("FileSource", "RecordType", "ColumnName"))
    names = {"FileSource": "file_source", "RecordType": "record_type", "ColumnName": "column_name", "DataType": "data_type",
             "Length": "length", "Precision": "precision", "Scale": "scale", "IsNullable": "is_nullable"}
    return store.read("layouts").select(*[F.col(c).alias(n) for c, n in names.items()])
