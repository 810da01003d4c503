"""Connected components of a large graph by DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dictforge.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``root``, the least node it is linked with, directly or not.

    ``links`` has long columns ``a`` and ``b``. Each round hangs every node's
    neighbours under its least neighbour, first the larger ones, then the smaller, so
    the depth of a component shrinks by a constant factor until all hang from its root.
    """

    def hang(pairs: DataFrame, least: DataFrame) -> DataFrame:
        return pairs.join(least, "node").select(F.col("next").alias("a"), F.col("least").alias("b"))

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("next")) \
            .union(edges.select(F.col("b").alias("node"), F.col("a").alias("next")))
        least = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
        larger = hang(both.where("next > node"), least).where("a <> b").distinct()
        down = larger.select(F.col("a").alias("node"), F.col("b").alias("next"))
        least = down.groupBy("node").agg(F.min("next").alias("least"))
        edges = stored(hang(down, least).union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
                       .where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
