"""Ordered type-mapping rules as ``when`` chains (first match wins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def catalog_logical_type(t) -> Column:
    """Logical layout type of a trimmed, upper-cased catalog type name.

    Rules, first match wins: NVARCHAR* String; *INT or *IDENTITY Integer;
    DATETIME* Datetime; NUMERIC* or DECIMAL* NUMERIC; SMALLMONEY* or MONEY* Float;
    NCHAR* or CHAR* Character; VARCHAR* String; FLAG Boolean; NAME String;
    UNIQUEIDENTIFIER Guid; anything else passes through unchanged.
    """
    t = _col(t)
    return (F.when(t.startswith("NVARCHAR"), "String")
            .when(t.endswith("INT") | t.endswith("IDENTITY"), "Integer")
            .when(t.startswith("DATETIME"), "Datetime")
            .when(t.startswith("NUMERIC") | t.startswith("DECIMAL"), "NUMERIC")
            .when(t.startswith("SMALLMONEY") | t.startswith("MONEY"), "Float")
            .when(t.startswith("NCHAR") | t.startswith("CHAR"), "Character")
            .when(t.startswith("VARCHAR"), "String")
            .when(t == "FLAG", "Boolean")
            .when(t == "NAME", "String")
            .when(t == "UNIQUEIDENTIFIER", "Guid")
            .otherwise(t))


def stage_type(t) -> Column:
    """Staging layout type of an upper-cased staging type, as a struct of
    (data_type, length, precision, scale); unset parts are null.

    VARCHAR* is String of length 255 (-1 for MAX); *INT is Integer; DATETIME* is
    Datetime with precision 7; NUMERIC* is NUMERIC(30,0); anything else has no type.
    """
    t = _col(t)
    is_varchar = t.startswith("VARCHAR")
    is_int = ~is_varchar & t.endswith("INT")
    is_dt = ~is_varchar & ~is_int & t.startswith("DATETIME")
    is_num = ~is_varchar & ~is_int & ~is_dt & t.startswith("NUMERIC")
    data_type = (F.when(is_varchar, "String").when(is_int, "Integer")
                 .when(is_dt, "Datetime").when(is_num, "NUMERIC"))
    length = F.when(is_varchar, F.when(t.endswith("MAX)"), -1).otherwise(255))
    precision = F.when(is_dt, 7).when(is_num, 30)
    scale = F.when(is_num, 0)
    return F.struct(data_type.cast("string").alias("data_type"), length.cast("int").alias("length"),
                    precision.cast("int").alias("precision"), scale.cast("int").alias("scale"))


def record_value_type(data_type, column_length, decimal_places) -> Column:
    """Value type of a record-model column from its warehouse type.

    INT/SMALLINT int; BIGINT long; VARCHAR/DATETIME2 String; CHAR char at length 1,
    else String; DATE DateType; TIME TimeType; DECIMAL long at length 28, else int
    at scale 0, else double; anything else null. Length and scale compare as numbers.
    """
    t = F.upper(_col(data_type))
    n, d = _col(column_length), _col(decimal_places)
    return (F.when(t.isin("INT", "SMALLINT"), "int")
            .when(t == "BIGINT", "long")
            .when(t.isin("VARCHAR", "DATETIME2"), "String")
            .when(t == "CHAR", F.when(n == 1, "char").otherwise("String"))
            .when(t == "DATE", "DateType")
            .when(t == "TIME", "TimeType")
            .when(t == "DECIMAL", F.when(n == 28, "long").when(d == 0, "int").otherwise("double")))
