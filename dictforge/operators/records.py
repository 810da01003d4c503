"""Staging records with repeating groups: latest version, base/child split and
reassembly, routing to live and history tables, conforming and constraint checks.

A repeating group is held as parallel arrays (``occ_qty``, ``occ_price``,
``occ_item``); the child table holds one row per (record, position).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dictforge.operators.entities import latest_per_key

RECORD_KEYS = ["file_source", "record_key"]
GROUP_FIELDS = [("occ_qty", "qty"), ("occ_price", "price"), ("occ_item", "item")]
AUDIT_FIELDS = ["is_deleted", "create_ts", "effective_ts", "modify_id"]
LATEST_COLUMNS = ["file_source", "record_key", "rectype", "acct_name", "amt_0", "occ_qty",
                  "occ_price", "occ_item", "is_deleted", "create_ts", "effective_ts", "modify_id"]


def effective_ts() -> Column:
    return F.coalesce(F.col("Modify_TS"), F.col("Create_TS"))


def deliveries(raw: DataFrame) -> DataFrame:
    """Raw extracts with the record columns by name, and the extract date as ``_dts``."""
    return raw.select(
        F.col("FileSource").alias("file_source"), F.col("RECORD_KEY").alias("record_key"),
        F.col("RECTYPE").alias("rectype"), F.col("ACCT_NAME").alias("acct_name"),
        F.col("AMT_0").alias("amt_0"), F.col("OCC_QTY").alias("occ_qty"),
        F.col("OCC_PRICE").alias("occ_price"), F.col("OCC_ITEM").alias("occ_item"),
        F.col("SOURCEDELETED").alias("is_deleted"), F.col("Create_TS").alias("create_ts"),
        effective_ts().alias("effective_ts"), F.col("Modify_ID").alias("modify_id"),
        F.col("DTS_DTTMSP").alias("_dts"))


# Of deliveries of a record, the one that is greatest in these columns, then in all, counts.
DELIVERY_ORDER = ["effective_ts", "_dts", "modify_id", "acct_name"]


def latest_records(raw: DataFrame) -> DataFrame:
    """One row per (FileSource, RECORD_KEY): the delivery with the greatest
    effective time (modify time, else create time), then extract date, then
    modifier, then account name, nulls lowest. Delivery order never matters."""
    return latest_per_key(deliveries(raw), RECORD_KEYS, DELIVERY_ORDER).select(*LATEST_COLUMNS)


def _empty_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.array().cast(_array_type(c)))


def _array_type(c: str) -> str:
    return {"occ_qty": "array<int>", "occ_price": "array<decimal(18,2)>",
            "occ_item": "array<string>"}[c]


def occurrence_count() -> Column:
    """Length of the longest of the parallel arrays, null arrays counting as empty."""
    return F.greatest(*[F.coalesce(F.size(F.col(a)), F.lit(0)) for a, _ in GROUP_FIELDS])


def split_base(latest: DataFrame) -> DataFrame:
    """Base rows: each record without its repeating group."""
    return latest.drop(*[a for a, _ in GROUP_FIELDS])


def split_children(latest: DataFrame, *carried: str) -> DataFrame:
    """Child rows keyed (record, occ_index), aligned across the parallel arrays, with the
    ``carried`` columns of their record.

    ``arrays_zip`` pads shorter arrays with nulls, so a record of lengths a, b, c
    gives max(a, b, c) rows; null arrays are read as empty first, since a null
    argument would null the whole zip.
    """
    zipped = F.arrays_zip(*[_empty_if_null(a).alias(n) for a, n in GROUP_FIELDS])
    exploded = latest.select(*RECORD_KEYS, *AUDIT_FIELDS, *carried,
                             F.posexplode(zipped).alias("occ_index", "_occ"))
    return exploded.select(
        *RECORD_KEYS, F.col("occ_index").cast("int"),
        *[F.col(f"_occ.{n}").alias(n) for _, n in GROUP_FIELDS], *AUDIT_FIELDS, *carried)


def with_occurrences(base: DataFrame, children: DataFrame) -> DataFrame:
    """``base`` with the parallel arrays of its child rows, each value at its position.

    Arrays have length 1 + the largest position of the record's children, with
    null where no child has that position, and are empty for records without
    children. Groups are one record's occurrences, sorted once.
    """
    fields = [n for _, n in GROUP_FIELDS]
    per_record = children.groupBy(*RECORD_KEYS).agg(
        F.collect_list(F.struct("occ_index", *fields)).alias("_found"), F.max("occ_index").alias("_max"))
    gaps = F.array_except(F.sequence(F.lit(0), F.col("_max")), F.col("_found.occ_index"))
    empty = [F.lit(None).cast(children.schema[n].dataType).alias(n) for n in fields]
    filled = F.sort_array(F.concat("_found", F.transform(gaps, lambda i: F.struct(i.alias("occ_index"), *empty))))
    rebuilt = per_record.select(*RECORD_KEYS, filled.alias("_all"))
    arrays = [F.coalesce(F.col(f"_all.{n}"), F.array().cast(_array_type(a))).alias(a) for a, n in GROUP_FIELDS]
    return base.join(rebuilt, RECORD_KEYS, "left").select(*base.columns, *arrays)


def assemble_records(base: DataFrame, children: DataFrame) -> DataFrame:
    """The keys of all base rows with their rebuilt arrays (see :func:`with_occurrences`)."""
    return with_occurrences(base.select(*RECORD_KEYS), children)


BASE_SCHEMA = ("file_source string, record_key decimal(30,0), rectype string, acct_name string, amt_0 decimal(18,2), "
               "create_ts timestamp, effective_ts timestamp, modify_id string")
CHILD_SCHEMA = ("file_source string, record_key decimal(30,0), occ_index int, qty int, price decimal(18,2), "
                "item string")


def rebuild_records(spark: SparkSession, base_folder: str, child_folder: str) -> DataFrame:
    """Whole records from any number of stored tables, read in one scan for each folder.

    A folder holds Parquet tables, at any depth, that may each lack some columns: a field
    that its table lacks is null. One row per record of the base tables, with its
    occurrences from the child tables.
    """
    base, children = [spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
                      for folder, schema in ((base_folder, BASE_SCHEMA), (child_folder, CHILD_SCHEMA))]
    return with_occurrences(base, children).select(*[c for c in LATEST_COLUMNS if c != "is_deleted"])


def route_records(latest: DataFrame) -> DataFrame:
    """Add ``base_table`` and ``child_table`` for each record.

    The base table is the file (without '_HIST'), then '_' and the trimmed,
    upper-cased record type when there is one, then '_HIST' for history files.
    Records with at least one occurrence also go to ``<base_table>_REOCCUR``.
    """
    fs = F.col("file_source")
    is_hist = fs.endswith("_HIST")
    file_ = F.when(is_hist, F.expr("substring(file_source, 1, length(file_source) - 5)")).otherwise(fs)
    rt = F.upper(F.trim(F.col("rectype")))
    has_rt = rt.isNotNull() & (rt != "")
    base = F.concat(file_, F.when(has_rt, F.concat(F.lit("_"), rt)).otherwise(F.lit("")),
                    F.when(is_hist, F.lit("_HIST")).otherwise(F.lit("")))
    child = F.when(occurrence_count() > 0, F.concat(base, F.lit("_REOCCUR")))
    return latest.withColumn("base_table", base).withColumn("child_table", child)


def access_occurrence(latest: DataFrame, i: int = 2, value: int = 0) -> DataFrame:
    """Read element ``i`` (from 0) of the quantity and price groups, and set the
    quantity at ``i`` to ``value`` when ``i`` is within the array."""
    q = F.col("occ_qty")
    set_q = F.when(F.lit(i) < F.size(q),
                   F.transform(q, lambda x, j: F.when(j == F.lit(i), F.lit(value).cast("int")).otherwise(x))
                   ).otherwise(q)
    return latest.select(*RECORD_KEYS, F.get(q, F.lit(i)).alias("qty_at"),
                         F.get(F.col("occ_price"), F.lit(i)).alias("price_at"),
                         set_q.alias("occ_qty_set"))


def parse_yyyymmdd(c: Column | str) -> Column:
    """A raw yyyymmdd text as a date when it is exactly eight digits and a real
    calendar date, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


DEFAULT_CLOCK = _dt.datetime(2023, 1, 1)


def timestamp_literal(ts: _dt.datetime) -> Column:
    """A wall-clock literal read in the session time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def conform_to_schema(raw: DataFrame, clock: _dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Cast raw staging fields to declared types and fill declared defaults; a
    bad value becomes null, no row is dropped. ``clock`` is the time default."""
    sc = F.col("STATUS_CD")
    return raw.select(
        F.col("FileSource").alias("file_source"), F.col("RECORD_KEY").alias("record_key"),
        parse_yyyymmdd("DATE").alias("record_date"),
        F.when(sc.isNull() | (sc == ""), F.lit("A")).otherwise(sc).alias("status_cd"),
        F.coalesce(F.col("Modify_TS"), timestamp_literal(clock)).alias("modify_ts"),
        F.col("AMT_0").alias("amt_0"), F.col("Modify_ID").alias("modify_id"))


# Layout limits checked on raw extracts.
MODIFY_ID_MAX_LENGTH = 20
ACCT_NAME_MAX_LENGTH = 40
CONSTRAINTS = ["key_repeated", "required_modify_ts", "length_modify_id", "length_acct_name",
               "invalid_date", "ragged_group"]


def check_constraints(raw: DataFrame) -> DataFrame:
    """Violations per layout constraint over all raw extracts, in one shuffle.

    Row-level counts are summed per key first, so the key-uniqueness check and
    the row checks share one partial aggregation; all six constraints are
    reported, with 0 where nothing violates.
    """
    def flag(c: Column) -> Column:
        return F.sum(F.coalesce(c, F.lit(False)).cast("long"))

    sizes = [F.coalesce(F.size(F.col(c)), F.lit(0)) for c in ("OCC_QTY", "OCC_PRICE", "OCC_ITEM")]
    per_key = raw.groupBy("FileSource", "RECORD_KEY").agg(
        F.count(F.lit(1)).alias("_n"),
        flag(F.col("Modify_TS").isNull()).alias("required_modify_ts"),
        flag(F.length("Modify_ID") > MODIFY_ID_MAX_LENGTH).alias("length_modify_id"),
        flag(F.length("ACCT_NAME") > ACCT_NAME_MAX_LENGTH).alias("length_acct_name"),
        flag(parse_yyyymmdd("DATE").isNull()).alias("invalid_date"),
        flag(~((sizes[0] == sizes[1]) & (sizes[1] == sizes[2]))).alias("ragged_group"))
    totals = per_key.agg(
        F.sum((F.col("_n") > 1).cast("long")).alias("key_repeated"),
        *[F.sum(c).alias(c) for c in CONSTRAINTS[1:]])
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("constraint_name"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("violations"))
        for c in CONSTRAINTS])).alias("_c"))
    return stacked.select("_c.constraint_name", "_c.violations")


def stamp_audit_columns(df: DataFrame, ts: _dt.datetime = DEFAULT_CLOCK, user: str = "loader") -> DataFrame:
    """Add the staging envelope: deleted flag, create and modify times, modifier."""
    return df.withColumns({
        "source_deleted": F.lit(False), "create_ts": timestamp_literal(ts),
        "modify_ts": timestamp_literal(ts), "modify_id": F.lit(user)})


def rectype_spellings(raw: DataFrame) -> DataFrame:
    """Raw discriminator spellings per file that route to the same record type
    (trimmed, upper-cased), with the rows carrying each normalised type. Only
    types spelt more than one way are listed."""
    norm = F.upper(F.trim(F.col("RECTYPE")))
    per_spelling = (raw.where(norm.isNotNull() & (norm != ""))
                    .groupBy(F.col("FileSource").alias("file_source"), norm.alias("rectype"),
                             F.col("RECTYPE").alias("spelling"))
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_spelling.groupBy("file_source", "rectype")
            .agg(F.array_join(F.array_sort(F.collect_list(F.concat(F.lit("["), F.col("spelling"), F.lit("]")))), ",")
                 .alias("spellings"), F.count(F.lit(1)).alias("_k"), F.sum("n").alias("rows"))
            .where(F.col("_k") > 1).drop("_k"))
