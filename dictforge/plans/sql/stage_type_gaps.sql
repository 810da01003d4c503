-- Staging types of version 242 without a layout type, per file.
WITH d AS (
  SELECT DISTINCT FileSource, LegacyTableName, LegacyColumnName, upper(LegacyEasyDataType) AS t, IsBase64,
    IsHistoryTable, MfdSchemaName
  FROM dict_columns
  WHERE VersionNumber = 242 AND LegacyTableName IS NOT NULL AND LegacyColumnName IS NOT NULL
    AND LegacyColumnName NOT IN ('Modification_Count', 'Distributed_KEY'))
SELECT FileSource AS file_source, t AS stage_easy_data_type, count(*) AS columns
FROM d
WHERE NOT (starts_with(t, 'VARCHAR') OR ends_with(t, 'INT') OR starts_with(t, 'DATETIME') OR starts_with(t, 'NUMERIC'))
   OR t IS NULL
GROUP BY FileSource, t
