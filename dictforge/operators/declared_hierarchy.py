"""Nesting tables by a declared hierarchy of any depth."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Level:
    """One level of a hierarchy: its table, the key of its rows, the column that names
    their parent (none at the top), the columns to keep by the names they get, and the
    name of the array that holds the rows in their parent."""

    table: str
    key: str
    columns: dict[str, str]
    parent: str | None = None
    name: str | None = None


def _attached(rows: list[DataFrame], levels: list[Level]) -> tuple[list[DataFrame], list[DataFrame]]:
    """Rows of each level that hang from a top row, and those that don't, going down from
    the top: whatever lies below a row without a parent is cut off with it."""
    kept, cut = [rows[0]], []
    for above, level, table in zip(levels, levels[1:], rows[1:]):
        parents = kept[-1].select(F.col(above.key).alias(level.parent)).distinct()
        kept.append(table.join(parents, level.parent, "left_semi"))
        cut.append(table.join(parents, level.parent, "left_anti"))
    return kept, cut


def nest_levels(rows: list[DataFrame], levels: list[Level]) -> DataFrame:
    """One row per top row with an array of its children, each holding its own, down to
    the last level. Arrays are in ascending order of key, and empty without children.

    Built from the bottom: each level is grouped by parent once, with the arrays of the
    level below already in place. Rows that don't hang from a top row are left out.
    """
    kept, _ = _attached(rows, levels)
    below: DataFrame | None = None
    for i in range(len(levels) - 1, -1, -1):
        level, table = levels[i], kept[i]
        fields: list[Column] = [F.col(source).alias(name) for source, name in level.columns.items()]
        if below is not None:
            array = levels[i + 1].name
            table = table.join(below.withColumnRenamed("_parent", level.key), level.key, "left")
            empty = F.array().cast(below.schema["_children"].dataType)
            fields.append(F.coalesce("_children", empty).alias(array))
        if i == 0:
            return table.select(*fields)
        ordered = F.array_sort(F.collect_list(F.struct(F.col(level.key).alias("_key"), F.struct(*fields).alias("_row"))))
        below = table.groupBy(F.col(level.parent).alias("_parent")).agg(
            F.transform(ordered, lambda x: x["_row"]).alias("_children"))
    raise ValueError("a hierarchy has at least one level")


def left_out(rows: list[DataFrame], levels: list[Level]) -> DataFrame:
    """Rows that don't hang from a top row: ``level`` (1 is the top), table, key and parent, as text."""
    _, cut = _attached(rows, levels)
    schema = "level int, table_name string, row_key string, parent_key string"
    out = rows[0].sparkSession.createDataFrame([], schema)
    for number, (level, table) in enumerate(zip(levels[1:], cut), start=2):
        out = out.unionByName(table.select(
            F.lit(number).alias("level"), F.lit(level.table).alias("table_name"),
            F.col(level.key).cast("string").alias("row_key"), F.col(level.parent).cast("string").alias("parent_key")))
    return out
