"""Column functions: keys, sentinels, identifiers and type rules, on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from dictforge.functions import keys as K
from dictforge.functions import types as TY


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_pad3_and_join_key(spark):
    df = one_col(spark, [0, 1, 42, 999, 1234, None], "int")
    got = [r[0] for r in df.select(K.pad3("x")).collect()]
    assert got == ["000", "001", "042", "999", "1234", None]
    row = spark.createDataFrame([(242, "F1", None, "C ")], "v int, f string, t string, c string") \
        .select(K.join_key("v", "f", "t", "c")).first()
    assert row[0] == "242-F1--C "


def test_decimal_text(spark):
    df = spark.createDataFrame([("7.5",), ("-0.5",), ("1500",), (None,)], "x string") \
        .select(F.col("x").cast("decimal(18,2)").alias("x"))
    assert [r[0] for r in df.select(K.decimal_text("x", 2)).collect()] == ["7.50", "-0.50", "1500.00", None]
    assert df.select(K.decimal_text("x", 3)).first()[0] == "7.500"


def test_sentinels(spark):
    df = one_col(spark, [None, "", "   ", "Blank Rectype", " A", "b"])
    got = [r[0] for r in df.select(K.blank_to_sentinel("x", "No Rectype", also=("Blank Rectype",))).collect()]
    assert got == ["No Rectype"] * 4 + [" A", "b"]
    got = [r[0] for r in df.select(K.null_or_empty_to("x", "S")).collect()]
    assert got == ["S", "S", "   ", "Blank Rectype", " A", "b"]


def test_version_from_path(spark):
    df = one_col(spark, ["/landing/2024/export 07/Dictionary Output v243.xlsx", "/a1/b2/none.xlsx",
                         "v2-4_1.xlsx", None])
    assert [r[0] for r in df.select(K.version_from_path("x")).collect()] == [243, None, 241, None]


def test_identifiers(spark):
    names = ["ACCT_NAME", "__a__b_", "DATE", "TIME", "HistoryAsOfDate", "COL R", "x", "ÄRGER_ß"]
    df = one_col(spark, names).select(
        "x", K.java_name("x").alias("j"), K.lower_first(K.java_name("x")).alias("m"),
        K.stage_name("x").alias("s"), K.accessor_name("x").alias("a"))
    got = {r["x"]: (r["j"], r["m"], r["s"], r["a"]) for r in df.collect()}
    assert got["ACCT_NAME"] == ("AcctName", "acctName", "ACCT_NAME", "AcctName")
    assert got["__a__b_"] == ("AB", "aB", "__a__b_", "AB")
    assert got["DATE"] == ("Date", "date", "DATE_R", "Date")
    assert got["TIME"][2:] == ("TIME_R", "Time")
    assert got["HistoryAsOfDate"] == ("HistoryAsOfDate", "historyAsOfDate", "HistoryAsOfDate", "HistoryAsOfDate")
    assert got["COL R"][0] == "Col r"
    assert got["x"] == ("X", "x", "x", "X")
    assert got["ÄRGER_ß"][0] == "ÄrgerSS" or got["ÄRGER_ß"][0].startswith("Ärger")


def test_catalog_logical_types(spark):
    cases = {"NVARCHAR": "String", "BIGINT": "Integer", "INT IDENTITY": "Integer", "DATETIME2": "Datetime",
             "NUMERIC": "NUMERIC", "DECIMAL": "NUMERIC", "SMALLMONEY": "Float", "MONEY": "Float",
             "NCHAR": "Character", "CHAR": "Character", "VARCHAR": "String", "FLAG": "Boolean",
             "NAME": "String", "UNIQUEIDENTIFIER": "Guid", "DATE": "DATE", "PHONE": "PHONE", "BIT": "BIT",
             "FLAGS": "FLAGS", "SMALLDATETIME": "SMALLDATETIME", "POINT": "Integer"}
    df = one_col(spark, list(cases)).select("x", TY.catalog_logical_type("x").alias("t"))
    assert {r["x"]: r["t"] for r in df.collect()} == cases


def test_stage_and_record_types(spark):
    df = one_col(spark, ["VARCHAR(MAX)", "VARCHAR(255)", "BIGINT", "DATETIME2(7)", "NUMERIC(30,0)", "BIT"])
    got = [tuple(r[0]) for r in df.select(TY.stage_type("x")).collect()]
    assert got == [("String", -1, None, None), ("String", 255, None, None), ("Integer", None, None, None),
                   ("Datetime", None, 7, None), ("NUMERIC", None, 30, 0), (None, None, None, None)]
    rows = [("int", 4, 0), ("SMALLINT", 2, 0), ("bigint", 8, 0), ("varchar", 9, 0), ("datetime2", 7, 0),
            ("char", 1, 0), ("char", 2, 0), ("date", 3, 0), ("time", 5, 0), ("decimal", 28, 2),
            ("decimal", 10, 0), ("decimal", 10, 2), ("money", 8, 4), (None, None, None)]
    df = spark.createDataFrame(rows, "t string, l int, d int")
    got = [r[0] for r in df.select(TY.record_value_type("t", "l", "d")).collect()]
    assert got == ["int", "int", "long", "String", "String", "char", "String", "DateType", "TimeType", "long",
                   "int", "double", None, None]


def test_scale_conf_sizes_partitions():
    from dictforge.session import scale_conf

    conf = scale_conf(100 * 2**40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (128 << 20)
    small = scale_conf(10 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "24"


def test_lower_case_columns(spark):
    from dictforge.sources.jdbc import lower_case_columns

    df = spark.createDataFrame([(1, "a")], "CustomerID long, CustomerName string")
    assert lower_case_columns(df).columns == ["customerid", "customername"]


def test_command_line_runs_a_job_with_parameters(spark, tmp_path):
    from conftest import data_dir
    from dictforge.__main__ import main

    out = tmp_path / "sources"
    main(["active_sources", data_dir("sf0.001"), "--set", "v=243", "--set", "include_history=true",
          "--out", str(out)], spark=spark)
    rows = spark.read.parquet(str(out)).collect()
    assert rows and any(r.file_source.endswith("_HIST") for r in rows)


def test_command_line_rejects_unknown_jobs_and_parameters(spark):
    import pytest

    from conftest import data_dir
    from dictforge.__main__ import main

    with pytest.raises(SystemExit, match="unknown job"):
        main(["no_such_job", data_dir("sf0.001")], spark=spark)
    with pytest.raises(SystemExit, match="no parameter"):
        main(["active_sources", data_dir("sf0.001"), "--set", "nope=1"], spark=spark)
