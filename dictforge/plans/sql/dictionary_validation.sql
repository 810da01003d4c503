-- Dictionary rows that would publish badly, per check.
SELECT 'null_legacy_table' AS check_name, dd_id FROM dict_columns WHERE LegacyTableName IS NULL
UNION ALL
SELECT 'unknown_rule', dd_id FROM dict_columns
WHERE TranslationRule IS NOT NULL AND TranslationRule NOT IN (SELECT ConversionRule FROM conversion_rules)
UNION ALL
SELECT 'repeated_row', dd_id FROM (
  SELECT dd_id, min(dd_id) OVER (PARTITION BY VersionNumber, SourceEnvironment, FileSource, RecordType, RecordTypeTranslated, MfdSchemaName, TableName, ColumnName, LegacyTableName, LegacyColumnName, SequenceNumber, SqlType, ColumnLength, DecimalPlaces, MfdEasyDataType, LegacyEasyDataType, TranslationRule, IsCurrent, OccurenceFlag, IsBase64, IsMemoryOptimized, HasHistoryGroup, IsHistoryTable) AS first_id FROM dict_columns)
WHERE dd_id > first_id
UNION ALL
SELECT 'type_conflict', d.dd_id FROM dict_columns d
WHERE d.SqlType IS NOT NULL AND EXISTS (
  SELECT 1 FROM dict_columns e
  WHERE e.VersionNumber = d.VersionNumber AND e.FileSource = d.FileSource AND e.TableName = d.TableName
    AND e.ColumnName = d.ColumnName AND upper(e.SqlType) <> upper(d.SqlType))
UNION ALL
SELECT 'padded_name', dd_id FROM dict_columns
WHERE LegacyColumnName <> trim(LegacyColumnName) OR SourceEnvironment <> trim(SourceEnvironment)
