-- Warehouse column entities of version 242 from MAIN.
WITH b AS (
  SELECT *,
    CASE WHEN max(CASE WHEN ends_with(TableName, 'REOCCUR') THEN 1 ELSE 0 END)
              OVER (PARTITION BY FileSource, RecordType) = 1 THEN 'Y' ELSE 'N' END AS rectype_reoccur_yn,
    CASE WHEN max(CASE WHEN ends_with(LegacyTableName, 'REOCCUR') THEN 1 ELSE 0 END)
              OVER (PARTITION BY FileSource) = 1 THEN 'Y' ELSE 'N' END AS stage_reoccur_yn,
    CASE WHEN max(CASE WHEN IsMemoryOptimized = 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY FileSource, RecordType) = 1 THEN 'Y' ELSE 'N' END AS is_memory_optimized
  FROM dict_columns WHERE VersionNumber = 242 AND SourceEnvironment = 'MAIN')
SELECT 'MAIN' AS partition_key,
  '242-' || b.FileSource || '-' || b.TableName || '-' ||
    CASE WHEN b.SequenceNumber BETWEEN 0 AND 999 THEN lpad(b.SequenceNumber::VARCHAR, 3, '0')
         ELSE b.SequenceNumber::VARCHAR END AS row_key,
  b.FileSource AS file_source,
  CASE WHEN b.RecordType IS NULL OR b.RecordType = '' THEN 'No Rectype' ELSE b.RecordType END AS record_type,
  b.TableName AS table_name, b.ColumnName AS column_name, upper(b.MfdEasyDataType) AS dw_easy_data_type,
  coalesce(r.FunctionName, 'No Rule') AS translation_rule, b.LegacyTableName AS stage_table_name,
  b.rectype_reoccur_yn, b.stage_reoccur_yn, b.LegacyColumnName AS stage_column_name,
  b.SequenceNumber AS sequence_number, b.is_memory_optimized, b.MfdSchemaName AS dw_schema_name,
  b.HasHistoryGroup AS has_history_group, b.IsHistoryTable AS is_history_table, t.TableName AS history_table_name,
  upper(b.SqlType) AS sql_type, b.ColumnLength AS column_length, b.DecimalPlaces AS decimal_places,
  b.OccurenceFlag AS occurence_flag,
  upper(CASE WHEN o.Filesource IS NOT NULL THEN o.Datatype ELSE b.SqlType END) AS java_data_type
FROM b
LEFT JOIN dict_columns t
  ON t.FileSource = b.FileSource || '_HIST' AND t.ColumnName = b.ColumnName
 AND t.OccurenceFlag = b.OccurenceFlag AND t.VersionNumber = b.VersionNumber
 AND coalesce(t.RecordType, 'blank') = coalesce(b.RecordType, 'blank')
 AND b.HasHistoryGroup = 'Y' AND t.IsHistoryTable = 'Y'
LEFT JOIN type_overrides o ON o.Filesource = b.FileSource AND o.ColumnName = b.ColumnName
LEFT JOIN conversion_rules r ON r.ConversionRule = b.TranslationRule
