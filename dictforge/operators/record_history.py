"""Records over time: their versions, the changes since a moment, and the balance of a load."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dictforge.operators.entities import latest_per_key
from dictforge.operators.records import DELIVERY_ORDER, LATEST_COLUMNS, RECORD_KEYS, deliveries, latest_records, timestamp_literal


def record_versions(raw: DataFrame) -> DataFrame:
    """Every version of every record with the time span in which it was valid.

    Deliveries of the same effective time are one version: the one that the latest
    version would be chosen from. The span ends where the next version begins, and is
    open for the last one. Late and repeated deliveries fall into place by their time.
    """
    versions = latest_per_key(deliveries(raw), [*RECORD_KEYS, "effective_ts"], DELIVERY_ORDER[1:])
    in_time = Window.partitionBy(*RECORD_KEYS).orderBy("effective_ts")
    return versions.select(
        *RECORD_KEYS, F.row_number().over(in_time).cast("int").alias("version_no"), F.col("effective_ts").alias("valid_from"),
        F.lead("effective_ts").over(in_time).alias("valid_to"), "rectype", "acct_name", "amt_0", "is_deleted", "modify_id")


def record_changes(raw: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """What turns the records known before ``cutoff`` into those known now.

    One row per changed record: ``operation`` (insert, replace or delete), partition_key
    and row_key, and the record as it is now. Both states come from one pass that groups
    the deliveries once.
    """
    rows = deliveries(raw)
    rest = [c for c in rows.columns if c not in (*RECORD_KEYS, *DELIVERY_ORDER)]
    delivery = F.struct(*DELIVERY_ORDER, *rest)
    both = rows.groupBy(*RECORD_KEYS).agg(
        F.max(delivery).alias("after"),
        F.max(F.when(F.col("effective_ts") < timestamp_literal(cutoff), delivery)).alias("before"))

    def present(state: str) -> Column:
        return F.col(state).isNotNull() & ~F.coalesce(F.col(f"{state}.is_deleted"), F.lit(False))

    operation = (F.when(present("after") & ~present("before"), "insert").when(present("before") & ~present("after"), "delete")
                 .when(present("after") & (F.col("after.effective_ts") >= timestamp_literal(cutoff)), "replace"))
    return both.withColumn("operation", operation).where(F.col("operation").isNotNull()).select(
        F.col("file_source").alias("partition_key"), F.col("record_key").cast("string").alias("row_key"), "operation",
        *[F.col(f"after.{c}").alias(c) for c in LATEST_COLUMNS if c not in RECORD_KEYS])


def delivered(batched: DataFrame, send: Callable[[int, list], None]) -> DataFrame:
    """Hands every batch to ``send(batch_no, rows)`` as one unit when the result is
    written, which lists the batches sent with their rows. A task holds one batch at a
    time; a task that runs twice sends its batches again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(number: int, rows: list) -> pa.RecordBatch:
            send(number, rows)
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([len(rows)], pa.int64())],
                                              names=["batch_no", "rows"])

        waiting: list = []
        for batch in batches:
            for row in batch.to_pylist():
                if waiting and waiting[0]["batch_no"] != row["batch_no"]:
                    yield sent(waiting[0]["batch_no"], waiting)
                    waiting = []
                waiting.append(row)
        if waiting:
            yield sent(waiting[0]["batch_no"], waiting)

    return batched.repartition("batch_no").sortWithinPartitions("batch_no", "row_key") \
        .mapInArrow(run, "batch_no long, rows long")


def load_balance(raw: DataFrame, base: DataFrame, children: DataFrame) -> DataFrame:
    """Per file, what became of its raw extracts, and control totals of the stored tables
    ``base`` and ``children``, which alone give the stored figures."""
    stored = base.select(*RECORD_KEYS).distinct().withColumn("_stored", F.lit(True))
    is_deleted, is_stored = F.coalesce("is_deleted", F.lit(False)), F.col("_stored").isNotNull()

    def number(condition: Column) -> Column:
        return F.sum(condition.cast("long"))

    records = latest_records(raw).select(*RECORD_KEYS, "is_deleted").join(stored, RECORD_KEYS, "left") \
        .groupBy("file_source").agg(F.count(F.lit(1)).alias("records"), number(is_deleted).alias("deleted"),
                                    number(is_stored).alias("stored"), number(~is_deleted & ~is_stored).alias("missing"))
    extracts = raw.groupBy(F.col("FileSource").alias("file_source")).agg(F.count(F.lit(1)).alias("extracts"))
    amounts = base.groupBy("file_source").agg(F.sum("amt_0").alias("amount_total"))
    occurrences = children.groupBy("file_source").agg(F.count(F.lit(1)).alias("occurrences"))
    joined = extracts.join(records, "file_source").join(amounts, "file_source", "left").join(occurrences, "file_source", "left")
    return joined.select(
        "file_source", "extracts", (F.col("extracts") - F.col("records")).alias("superseded"), "deleted", "stored", "missing",
        F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
        F.coalesce("amount_total", F.lit(0)).cast("decimal(28,2)").alias("amount_total"))


def unbalanced(balance: DataFrame) -> DataFrame:
    """Files with missing records, or with more or fewer accounted for than were extracted."""
    accounted = F.col("superseded") + F.col("deleted") + F.col("stored") + F.col("missing")
    return balance.where((F.col("missing") > 0) | (F.col("extracts") != accounted))
