-- Layout type of every stage entity of version 242.
WITH d AS (
  SELECT DISTINCT FileSource,
    '242-' || coalesce(FileSource, '') || '-' || LegacyTableName || '-' || LegacyColumnName AS row_key,
    LegacyTableName AS stage_table_name, LegacyColumnName AS stage_column_name,
    upper(LegacyEasyDataType) AS stage_easy_data_type, IsBase64 AS is_base64, IsHistoryTable AS is_history,
    MfdSchemaName AS mfd_schema_name
  FROM dict_columns
  WHERE VersionNumber = 242 AND LegacyTableName IS NOT NULL AND LegacyColumnName IS NOT NULL
    AND LegacyColumnName NOT IN ('Modification_Count', 'Distributed_KEY')),
se AS (
SELECT 'MAIN' AS partition_key, row_key, 'Legacy' AS schema_name, stage_table_name, stage_column_name,
  stage_easy_data_type, is_base64, is_history, mfd_schema_name,
  row_number() OVER (PARTITION BY FileSource, stage_table_name
                     ORDER BY stage_column_name NULLS FIRST, stage_easy_data_type NULLS FIRST,
                              is_base64 NULLS FIRST, is_history NULLS FIRST, mfd_schema_name NULLS FIRST)::INTEGER
    AS sequence_number
FROM d
)
SELECT row_key, stage_easy_data_type,
  CASE WHEN starts_with(t, 'VARCHAR') THEN 'String' WHEN ends_with(t, 'INT') THEN 'Integer'
       WHEN starts_with(t, 'DATETIME') THEN 'Datetime' WHEN starts_with(t, 'NUMERIC') THEN 'NUMERIC' END AS data_type,
  CASE WHEN starts_with(t, 'VARCHAR') THEN CASE WHEN ends_with(t, 'MAX)') THEN -1 ELSE 255 END END AS length,
  CASE WHEN NOT starts_with(t, 'VARCHAR') AND NOT ends_with(t, 'INT') AND starts_with(t, 'DATETIME') THEN 7
       WHEN NOT starts_with(t, 'VARCHAR') AND NOT ends_with(t, 'INT') AND NOT starts_with(t, 'DATETIME')
            AND starts_with(t, 'NUMERIC') THEN 30 END AS "precision",
  CASE WHEN NOT starts_with(t, 'VARCHAR') AND NOT ends_with(t, 'INT') AND NOT starts_with(t, 'DATETIME')
            AND starts_with(t, 'NUMERIC') THEN 0 END AS scale
FROM (SELECT *, upper(stage_easy_data_type) AS t FROM se)
