"""Read the result of a SQL query from a relational database, in parallel splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case, so rows are read back by lower-case name."""
    return df.toDF(*[c.lower() for c in df.columns])


def jdbc_query_scan(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None,
                    split_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Run ``sql`` on the database at ``url`` and return its rows with lower-cased
    column names.

    Without ``split_column`` the query runs as one read (``query`` option). With
    it, the query becomes a derived table read in ``num_partitions`` range splits
    of ``split_column`` between ``lower_bound`` and ``upper_bound``, each split a
    separate connection and task. Credentials come in ``properties`` from the
    caller, never from code.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split_column is None:
        reader = reader.option("query", sql)
    else:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a split read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("dbtable", f"({sql}) split_source")
                  .option("partitionColumn", split_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return lower_case_columns(reader.load())
