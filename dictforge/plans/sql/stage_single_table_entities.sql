-- One staging entity per dictionary row of version 242, children folded into their base.
WITH d AS (
  SELECT *, CASE WHEN RecordTypeTranslated IS NULL OR RecordTypeTranslated = '' THEN 'NULL'
                 ELSE RecordTypeTranslated END AS rt
  FROM dict_columns
  WHERE VersionNumber = 242 AND LegacyColumnName IS NOT NULL
    AND LegacyColumnName NOT IN ('Distributed_KEY', 'Modification_Count')
    AND LegacyColumnName NOT LIKE '%RECORD_KEY'),
t AS (SELECT *, coalesce(replace(LegacyTableName, '_REOCCUR', ''), '') || '_' || rt AS tbl FROM d)
SELECT 'MAIN' AS partition_key, '242-' || FileSource || '-' || tbl || '-' || LegacyColumnName AS row_key,
  FileSource AS file_source, 'Legacy' AS schema_name, rt AS record_type, tbl AS stage_table_name,
  LegacyColumnName AS stage_column_name, upper(LegacyEasyDataType) AS stage_easy_data_type,
  SequenceNumber AS sequence_number, IsBase64 AS is_base64
FROM t
