"""Removal of boilerplate lines that many sites share.

A line's spread is the number of distinct sites it occurs on. Sketches per line hash
estimate it by aggregation; only lines near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dictforge.llm.storage import corpus_table, stored

SKETCH_BITS = 10  # 2**10 registers: a standard error of 1.04 / 32
NEAR = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)  # four standard errors
PARTS = 64  # sketches per line before they merge, so that a common line is shared out
COMMON = 1_000  # a line with over one in so many rows is common; fewer lines than that can be


def line_hash(line: Column) -> Column:
    """Hash of a line without the white space around it; null for a blank line."""
    text = F.btrim(line, F.lit(" \t\x0b\f\r"))
    return F.when(text != "", F.xxhash64(text))


def rows_of(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """``lines`` joined with a list of distinct lines that tells which are ``common``.
    Those are fewer than ``COMMON``, so they are broadcast and their rows stay where they
    are; no other line has enough rows to burden a task."""
    common = F.broadcast(listed.where("common").drop("common"))
    others = lines.join(common.select("line"), "line", "left_anti")
    return lines.join(common, "line").union(others.join(listed.where("not common").drop("common"), "line"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line`` hashes found on at least ``min_sites`` distinct sites, each with the
    ``first`` document that has it, and whether it is ``common``. ``lines`` has line, doc
    and site, a row for each line of a document; a null site counts as none."""
    # A line is on no more sites than documents: for most lines this ends the search.
    repeated = stored(lines.groupBy("line").agg(
        F.count("site").alias("n"), F.min("doc").alias("first"), (F.count("*") > lines.count() / COMMON).alias("common"))
        .where(F.col("n") >= min_sites).drop("n"), "repeated-lines")
    candidates = rows_of(lines, repeated.select("line", "common"))
    sketches = candidates.groupBy("line", F.pmod("doc", F.lit(PARTS)).alias("part")) \
        .agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"))
    spread = stored(sketches.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sites")), "line-spread")
    sure = spread.where(F.col("sites") > min_sites * (1 + NEAR)).select("line")
    near = spread.where(F.col("sites").between(min_sites * (1 - NEAR), min_sites * (1 + NEAR))).select("line")
    exact = rows_of(lines, repeated.join(near, "line").select("line", "common")) \
        .groupBy("line", "site").agg(F.lit(1).alias("one")) \
        .groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites).select("line")
    return stored(repeated.join(sure.union(exact), "line", "left_semi"), "shared-lines")


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 5) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``n_removed`` of them.

    A line found on ``min_sites`` distinct values of ``site`` stays only in one
    document, so no content is lost altogether. The default is low because a site that
    holds much of a corpus leaves few others to spread to. Lines are compared without
    the white space around them; blank lines and the order of the rest stay. No document
    is dropped: one of boilerplate alone keeps an empty text, and a null text stays
    null. Rows that repeat both ``doc_id`` and text are treated alike. Other columns
    pass through under any name, except that an existing ``n_removed`` is replaced.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").alias("text"),
                       F.xxhash64("doc_id", "text").alias("doc"))
    hashes = F.array_distinct(F.transform(F.split("text", "\n"), line_hash))
    lines = stored(docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.col(site).cast("string").alias("site"),
                               F.explode(hashes).alias("line")).where("line is not null"), "lines")
    shared = widespread_lines(lines, min_sites)
    removed = rows_of(lines, shared).where(F.col("doc") != F.col("first")) \
        .groupBy("doc").agg(F.collect_set("line").alias("removed"))
    kept = F.filter(F.split("text", "\n"),
                    lambda line: ~F.coalesce(F.array_contains("removed", line_hash(line)), F.lit(False)))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    before, after = F.size(F.split("text", "\n")), F.size(kept)
    return rows.join(removed, "doc", "left").select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "n_removed"],
        F.when(F.col("removed").isNull(), 0).otherwise(before - after).alias("n_removed"))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that five or more sources share."""
    return remove_boilerplate(corpus_table(spark, sf_dir, "documents").select("doc_id", "source", "text")) \
        .select("doc_id", "text", "n_removed")
