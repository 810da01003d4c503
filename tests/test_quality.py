"""Dictionary checks on made-up rows, including a hot group of copies."""

from __future__ import annotations

from dictforge.operators.quality import rule_usage, validation_flags, version_diff
from dictforge.sources.tables import SCHEMAS


def dd_rows(spark, rows):
    names = SCHEMAS["dict_columns"].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["dict_columns"])


def row(dd_id, **kw):
    base = {"dd_id": dd_id, "VersionNumber": 242, "SourceEnvironment": "MAIN", "FileSource": "F1",
            "TableName": "F1", "ColumnName": "C1", "LegacyTableName": "F1", "LegacyColumnName": "C1",
            "SqlType": "int", "MfdEasyDataType": "int(4)", "TranslationRule": "RULE_1", "IsCurrent": 0,
            "OccurenceFlag": 0, "SequenceNumber": 1, "HasHistoryGroup": "N", "IsHistoryTable": "N"}
    base.update(kw)
    return base


def rules(spark):
    return spark.createDataFrame([("RULE_1", "f1", None, True), ("RULE_2", None, None, False)],
                                 SCHEMAS["conversion_rules"])


def test_hot_group_of_copies_and_other_checks(spark):
    copies = [row(i) for i in range(1, 1001)]
    others = [row(2001, ColumnName="C2", LegacyColumnName="C2 ", SqlType="INT"),
              row(2002, ColumnName="C2", LegacyColumnName="C2", SqlType="varchar", TranslationRule="RULE_9"),
              row(2003, ColumnName="C3", LegacyTableName=None, SourceEnvironment=" MAIN", SqlType=None),
              row(2004, ColumnName="C3", SqlType="bigint", RecordType=None)]
    got = validation_flags(dd_rows(spark, copies + others).repartition(7), rules(spark)).collect()
    by_check = {}
    for r in got:
        by_check.setdefault(r.check_name, set()).add(r.dd_id)
    assert by_check["repeated_row"] == set(range(2, 1001))
    assert by_check["unknown_rule"] == {2002}
    assert by_check["null_legacy_table"] == {2003}
    assert by_check["padded_name"] == {2001, 2003}
    assert by_check["type_conflict"] == {2001, 2002}


def test_version_diff_and_rule_usage(spark):
    rows = [row(1, VersionNumber=242, ColumnName="A", MfdEasyDataType="int(4)"),
            row(2, VersionNumber=243, ColumnName="A", MfdEasyDataType="INT(4)"),
            row(3, VersionNumber=242, ColumnName="B", MfdEasyDataType="int(4)"),
            row(4, VersionNumber=243, ColumnName="B", MfdEasyDataType="char(2)"),
            row(5, VersionNumber=243, ColumnName="B", MfdEasyDataType="char(2)"),
            row(6, VersionNumber=242, ColumnName="D", TranslationRule="RULE_2"),
            row(7, VersionNumber=243, ColumnName="E", TranslationRule="RULE_7", MfdEasyDataType=None)]
    dd = dd_rows(spark, rows)
    diff = {r.column_name: (r.status, r.type_a, r.type_b) for r in version_diff(dd, 242, 243).collect()}
    assert diff == {"B": ("changed", "INT(4)", "CHAR(2)"), "D": ("removed", "INT(4)", None),
                    "E": ("added", None, None)}
    usage = {r.rule: (r.is_active, r.rows, r.versions, r.status) for r in rule_usage(dd, rules(spark)).collect()}
    assert usage == {"RULE_1": (1, 5, 2, "active"), "RULE_2": (0, 1, 1, "inactive"),
                     "RULE_7": (None, 1, 1, "unknown")}
