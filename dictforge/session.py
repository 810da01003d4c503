"""Spark session settings and the shared work folder used by jobs that store tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics, UTC wall clock, adaptive execution
# (partition coalescing and skew-join splitting at run time) and no web UI.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "dictforge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone"):
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that store tables or cut lineage write below it, so that every executor
    can read what another one wrote. A folder set with ``setCheckpointDir`` is
    used when the setting is absent; a session with neither is a configuration
    error, never a reason to fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_run_id(job: str) -> str:
    """An id for one run of a job; pass it again to resume that run after a stop."""
    return f"{job}-{uuid.uuid4().hex}"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def scale_conf(input_bytes: int, total_cores: int, partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Partition settings for a cluster run over ``input_bytes`` of input.

    Shuffles start with enough partitions for ~``partition_bytes`` each (at least
    three waves of the cluster's cores) and adaptive execution coalesces them down
    to the advisory size after each stage; scans split files into
    ``partition_bytes`` pieces; skewed join partitions over four times the median
    are split at run time. Apply with ``build_session(conf=scale_conf(...))``.
    """
    initial = max(3 * total_cores, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
    }


def run_concurrently(fn, items: list) -> list:
    """Run ``fn`` on each item in its own thread, so independent Spark jobs (such
    as writes of unrelated tables) are scheduled together instead of one after
    another. Results come back in item order; the first error is raised after
    every call has finished."""
    from concurrent.futures import ThreadPoolExecutor

    if not items:
        return []
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [pool.submit(fn, item) for item in items]
    return [f.result() for f in futures]
