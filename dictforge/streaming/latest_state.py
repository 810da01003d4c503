"""Keep the latest version of each keyed record from a stream of extracts.

The stream is aggregated per key with ``max_by`` over an explicit total order;
Spark keeps the running winner of each key in its state store, so a late or
repeated delivery can never replace a newer one. Each micro-batch emits only
the keys it touched (update mode), and ``foreachBatch`` writes them to a change
log folder named by batch id: a retried batch rewrites its own folder, so the
sink is idempotent, and the checkpoint lets a restarted query resume from the
last completed batch. The current table is the latest change per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dictforge.operators.entities import latest_per_key
from dictforge.operators.records import RECORD_KEYS, effective_ts
from dictforge.operators.trade import order_entities
from dictforge.session import new_run_folder
from dictforge.sources.tables import SCHEMAS, table_path


def latest_per_key_stream(stream: DataFrame, keys: list[str], order: list[Column | str],
                          values: list[str]) -> DataFrame:
    """Streaming aggregate: per key, the values of the row greatest in ``order``
    (then in the values themselves, for a total order). The state per key is one
    struct of the ordering values and the kept values."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(v).alias(f"_t{i}") for i, v in enumerate(values)])
    agg = stream.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return agg.select(*keys, *[F.col(f"_w._t{i}").alias(v) for i, v in enumerate(values)])


def run_to_change_log(state: DataFrame, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True, processing_time: str | None = None):
    """Run the streaming aggregate, appending each batch's changed keys to
    ``<out_dir>/changes/batch_id=<n>``. With ``available_now`` the query processes
    everything available and stops; otherwise it keeps running."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}")

    writer = (state.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_current(spark: SparkSession, out_dir: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current table: per key, the latest of the compacted base (if any) and the
    changes of the batches after it.

    Each base lives in ``<out_dir>/base/upto=<batch id>``; only the newest one is
    read (partition pruning on ``upto``), with the change folders past it.
    """
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    upto = _latest_base(spark, out_dir)
    try:
        changes = spark.read.schema(full).parquet(f"{out_dir}/changes")
    except AnalysisException as error:  # the stream has had no rows yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        changes = spark.createDataFrame([], full)
    if upto is None:
        merged = changes
    else:
        base_schema = T.StructType([*full.fields, T.StructField("upto", T.LongType())])
        base = (spark.read.schema(base_schema).parquet(f"{out_dir}/base")
                .where(F.col("upto") == F.lit(upto)).drop("upto"))
        merged = base.unionByName(changes.where(F.col("batch_id") > F.lit(upto)))
    return latest_per_key(merged, keys, ["batch_id"]).drop("batch_id")


def _latest_base(spark: SparkSession, out_dir: str) -> int | None:
    """Newest compacted base, from the ``upto`` partition values alone."""
    try:
        row = spark.read.parquet(f"{out_dir}/base").agg(F.max("upto")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if row is None or row[0] is None else int(row[0])


def compact(spark: SparkSession, out_dir: str, keys: list[str], schema: T.StructType) -> int | None:
    """Fold the change log into a new base snapshot, so later reads scan the
    current state plus recent batches instead of the whole history. Returns the
    last batch id the base covers. Older bases and changes stay in place."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    last = spark.read.schema(full).parquet(f"{out_dir}/changes").agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    current = read_current(spark, out_dir, keys, schema)
    # Every row of the base takes the batch id it is valid up to.
    (current.withColumn("batch_id", F.lit(last).cast("long"))
     .write.mode("errorifexists").parquet(f"{out_dir}/base/upto={last}"))
    return int(last)


# ---------------------------------------------------------------- the two maintained tables

ORDER_STATE_COLUMNS = ["order_id", "customer_id", "order_date", "comments", "last_edited_when"]
LEGACY_STATE_COLUMNS = ["effective_ts", "is_deleted", "modify_id"]


def order_entity_state(stream: DataFrame) -> DataFrame:
    """Order entities kept current: a later edit replaces the stored entity,
    an equal or earlier one never does."""
    entities = order_entities(stream)
    return latest_per_key_stream(entities, ["partition_key", "row_key"], ["last_edited_when"],
                                 ORDER_STATE_COLUMNS)


def legacy_record_state(stream: DataFrame) -> DataFrame:
    """Latest staging record per (file, key), in the same order as the batch
    reduction: effective time, extract date, modifier, account name."""
    shaped = stream.select(
        F.col("FileSource").alias("file_source"), F.col("RECORD_KEY").alias("record_key"),
        effective_ts().alias("effective_ts"), F.col("SOURCEDELETED").alias("is_deleted"),
        F.col("Modify_ID").alias("modify_id"), F.col("DTS_DTTMSP").alias("_dts"),
        F.col("ACCT_NAME").alias("_acct"), F.col("RECTYPE").alias("_rt"), F.col("AMT_0").alias("_amt"),
        F.col("OCC_QTY").alias("_q"), F.col("OCC_PRICE").alias("_p"), F.col("OCC_ITEM").alias("_i"),
        F.col("Create_TS").alias("_c"))
    # Same tie-breaks, in the same order, as the batch reduction.
    order = ["effective_ts", "_dts", "modify_id", "_acct", "_rt", "_acct", "_amt", "_q", "_p", "_i",
             "is_deleted", "_c"]
    return latest_per_key_stream(shaped, RECORD_KEYS, order, LEGACY_STATE_COLUMNS)


def as_stream_path(source: str) -> str:
    """The file stream source watches a folder or a glob; a single table file is
    addressed as a glob that matches exactly that file."""
    src = source.rstrip("/")
    if src.endswith(".parquet") and not any(ch in src for ch in "*?[{"):
        return f"{src[:-1]}[{src[-1]}]"
    return source


def _maintain(spark: SparkSession, source: str, schema: T.StructType, build: Callable[[DataFrame], DataFrame],
              keys: list[str], work_dir: str | None, job: str, max_files_per_trigger: int | None) -> DataFrame:
    work_dir = work_dir or new_run_folder(spark, job)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    state = build(reader.parquet(as_stream_path(source)))
    run_to_change_log(state, f"{work_dir}/out", f"{work_dir}/checkpoint")
    return read_current(spark, f"{work_dir}/out", keys, state.schema)


def maintain_order_entities(spark: SparkSession, source: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the order extracts under ``source`` (files, in any order and
    batching) and return the current order entity table."""
    return _maintain(spark, source, SCHEMAS["trade_orders"], order_entity_state,
                     ["partition_key", "row_key"], work_dir, "stream_orders", max_files_per_trigger)


def maintain_legacy_records(spark: SparkSession, source: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    return _maintain(spark, source, SCHEMAS["legacy_records"], legacy_record_state,
                     RECORD_KEYS, work_dir, "stream_legacy", max_files_per_trigger)


def stream_order_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order entity table kept current from a stream of the order extracts."""
    return maintain_order_entities(spark, table_path(base_dir, "trade_orders")).select(
        "partition_key", "row_key", *ORDER_STATE_COLUMNS)


def stream_legacy_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest state of each staging record kept from a stream of the raw extracts."""
    return maintain_legacy_records(spark, table_path(base_dir, "legacy_records")).select(
        *RECORD_KEYS, *LEGACY_STATE_COLUMNS)
