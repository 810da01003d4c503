"""Column expressions for entity keys, sentinels and identifiers.

Every function returns a native ``Column``: they run inside whole-stage codegen and
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_RECTYPE = "No Rectype"
NO_RECTYPE_VALUE = "No Rectype Value"
# Column names that keep their spelling when turned into program identifiers.
KEEP_AS_IS_NAMES = ("HistoryAsOfDate", "PurgeAfterDate")
# Column names that collide with type keywords and get an '_R' suffix in staging.
RESERVED_STAGE_NAMES = ("DATE", "TIME")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_part(c) -> Column:
    """A key part as text, with null written as empty text."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def join_key(*parts) -> Column:
    """Concatenate key parts with '-', writing null parts as empty text but keeping
    their separators (unlike ``concat``, which nulls the whole key)."""
    return F.concat_ws("-", *[key_part(p) for p in parts])


def pad3(n) -> Column:
    """An integer with at least three digits, zero padded: 1 -> '001', 1234 -> '1234'.
    Null stays null."""
    n = _col(n)
    body = F.format_string("%03d", F.abs(n.cast("long")))
    return F.when(n.isNull(), F.lit(None).cast("string")) \
        .when(n < 0, F.concat(F.lit("-"), body)).otherwise(body)


def decimal_text(c, scale: int) -> Column:
    """Plain decimal text with exactly ``scale`` decimals, no exponent or grouping."""
    return _col(c).cast(f"decimal(38,{scale})").cast("string")


def is_blank(c) -> Column:
    """Null, empty, or only blanks."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def blank_to_sentinel(c, sentinel: str, also: tuple[str, ...] = ()) -> Column:
    """Replace null or blank text (and any value in ``also``) by ``sentinel``."""
    c = _col(c)
    cond = is_blank(c)
    if also:
        cond = cond | c.isin(*also)
    return F.when(cond, F.lit(sentinel)).otherwise(c)


def null_or_empty_to(c, sentinel: str) -> Column:
    """Replace null or exactly empty text by ``sentinel`` (blanks are a value)."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(sentinel)).otherwise(c)


def version_from_path(path) -> Column:
    """All decimal digits of the file name (after the last '/'), joined, as an int."""
    name = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    digits = F.regexp_replace(name, r"[^0-9]", "")
    return F.when(digits == "", F.lit(None).cast("int")).otherwise(digits.try_cast("int"))


def pascal_case(c) -> Column:
    """Snake case to Pascal case: lower-case, split on '_', drop empty pieces,
    capitalise the first character of each piece, join."""
    c = _col(c)
    pieces = F.filter(F.split(F.lower(c), "_"), lambda p: p != "")
    caps = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(caps, "")


def java_name(c) -> Column:
    c = _col(c)
    return F.when(c.isin(*KEEP_AS_IS_NAMES), c).otherwise(pascal_case(c))


def lower_first(c) -> Column:
    c = _col(c)
    return F.concat(F.lower(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def stage_name(c) -> Column:
    c = _col(c)
    return F.when(c.isin(*RESERVED_STAGE_NAMES), F.concat(c, F.lit("_R"))).otherwise(c)


def accessor_name(c) -> Column:
    """Java form of the staging name, without the trailing 'R' of an '_R' name."""
    s = stage_name(c)
    j = java_name(s)
    return F.when(s.endswith("_R"), j.substr(F.lit(1), F.length(j) - 1)).otherwise(j)
