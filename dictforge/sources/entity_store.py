"""Keyed entity tables stored as Parquet snapshots with an append-only commit log.

An entity table is a DataFrame with non-null ``partition_key`` and ``row_key``.
Plain Parquet offers no transactions, so every write goes to a new snapshot
folder, clustered by key, and becomes visible only once a one-row entry is
appended to the store's ``_log``. A job that stops part-way leaves at most an
unreferenced snapshot behind; readers never see a partial table, and a rerun
can ask the log which of its writes already completed. Nothing is ever written
over a path that is being read.

A table may be divided into named parts, such as one per version. Each part has a
snapshot of its own, so a job that changes one part leaves the files of the others alone.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_COLUMNS = ("partition_key", "row_key")

LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("part", T.StringType()),  # null: the whole table
])


def clustered(df: DataFrame, keys: tuple[str, ...] = KEY_COLUMNS) -> DataFrame:
    """Range-partition and sort by key so files hold disjoint, ordered key ranges.

    Range partitioning on both keys spreads a hot partition key over many files
    instead of one directory per key, and the sort gives each row group tight
    min/max statistics for key-range scans.
    """
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


class EntityStore:
    """A folder of entity tables: ``<root>/<table>/snapshot-<id>`` plus ``<root>/_log``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: list | None = None
        # Table writes may run as concurrent jobs from several threads; commits,
        # which append to one log folder, are serialised.
        self._lock = threading.RLock()

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def entries(self) -> list:
        """Commit-log entries, read once per store object and then kept current
        by its own commits. The log has one small row per commit."""
        with self._lock:
            if self._entries is None:
                self._entries = [r.asDict() for r in self.log().collect()]
            return self._entries

    def refresh(self) -> "EntityStore":
        """Forget the cached log, after another writer committed to this store."""
        with self._lock:
            self._entries = None
        return self

    def current(self, table: str) -> dict[str | None, dict]:
        """The newest entry of each part of a table, or of the table as a whole (None),
        which replaces earlier parts."""
        parts: dict[str | None, dict] = {}
        for entry in sorted((e for e in self.entries() if e["table_name"] == table),
                            key=lambda e: (e["committed_at"], e["snapshot"] or "")):
            if entry["part"] is None:
                parts = {}
            parts[entry["part"]] = entry
        return {part: entry for part, entry in parts.items() if entry["snapshot"]}

    def exists(self, table: str) -> bool:
        return bool(self.current(table))

    def is_whole(self, table: str) -> bool:
        return None in self.current(table)

    def read(self, table: str, schema: T.StructType | None = None, parts: list[str] | None = None) -> DataFrame:
        """The committed state of ``table``, or of some of its parts; empty (with
        ``schema``) when never written."""
        paths = [e["snapshot"] for part, e in self.current(table).items() if parts is None or part in parts]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"entity table {table!r} has no committed snapshot")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def completed_steps(self, run_id: str) -> dict[str, int]:
        """Steps of ``run_id`` already committed, with the rows each stored."""
        steps: dict[str, int] = {}
        for entry in self.entries():
            if entry["run_id"] == run_id:
                steps[entry["step"]] = steps.get(entry["step"], 0) + entry["rows"]
        return steps

    def write(self, table: str, df: DataFrame, run_id: str | None = None,
              step: str | None = None, cluster_by: tuple[str, ...] | None = KEY_COLUMNS,
              partition_by: str | None = None) -> int:
        """Store ``df`` as the new state of ``table`` and commit it; returns rows written.

        Rows are counted with an observation during the write itself, so the
        data is not scanned twice. ``partition_by`` gives each value of that
        column its own folder (for example one per target table); the rows are
        range-partitioned on it and ``cluster_by``, so each task writes into one
        or a few folders while a large value still spreads over several tasks. Without
        ``cluster_by`` rows are written as they come.
        """
        snap = f"{self.root}/{table}/snapshot-{uuid.uuid4().hex}"
        obs = Observation(f"write_{table}_{uuid.uuid4().hex[:8]}")
        keys = (partition_by, *cluster_by) if partition_by and cluster_by else cluster_by
        out = clustered(df, keys) if keys else df
        writer = out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(snap)
        rows = int(obs.get.get("rows", 0) or 0)
        self._commit(table, {None: (snap, rows)}, run_id, step)
        return rows

    def write_parts(self, table: str, df: DataFrame, column: str, run_id: str | None = None,
                    step: str | None = None, cluster_by: tuple[str, ...] = KEY_COLUMNS) -> dict[str, int]:
        """Store the rows of each value of ``column`` as the new state of the part of that
        name, in one write, and commit all of them together; returns the rows of each.
        Parts without rows in ``df`` stay as they are."""
        snap = f"{self.root}/{table}/parts-{uuid.uuid4().hex}"
        named = df.withColumn("part", F.col(column).cast("string")).drop(column)
        clustered(named, ("part", *cluster_by)).write.partitionBy("part").parquet(snap)
        counts = self.spark.read.schema(named.schema).parquet(snap).groupBy("part", F.element_at(
            F.split(F.input_file_name(), "/"), -2).alias("folder")).agg(F.count(F.lit(1)).alias("rows")).collect()  # a row per part
        stored = {row.part: (f"{snap}/{row.folder}", row.rows) for row in counts}
        if stored:
            self._commit(table, stored, run_id, step)
        return {part: rows for part, (_, rows) in stored.items()}

    def drop_parts(self, table: str, parts: list[str]) -> None:
        """Take parts out of a table; no file is rewritten."""
        if parts:
            self._commit(table, {part: (None, 0) for part in parts}, None, None)

    def _commit(self, table: str, parts: dict, run_id: str | None, step: str | None) -> None:
        with self._lock:
            now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            values = [(table, snap, rows, run_id, step or table, now, part) for part, (snap, rows) in parts.items()]
            entries = self.entries()
            self.spark.createDataFrame(values, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
            entries += [dict(zip(LOG_SCHEMA.fieldNames(), row)) for row in values]
