-- Record model of version 242: columns with value types and identifiers.
WITH b AS (
  SELECT *,
    CASE WHEN max(CASE WHEN ends_with(TableName, 'REOCCUR') THEN 1 ELSE 0 END)
              OVER (PARTITION BY FileSource, RecordType) = 1 THEN 'Y' ELSE 'N' END AS rectype_reoccur_yn,
    CASE WHEN max(CASE WHEN ends_with(LegacyTableName, 'REOCCUR') THEN 1 ELSE 0 END)
              OVER (PARTITION BY FileSource) = 1 THEN 'Y' ELSE 'N' END AS stage_reoccur_yn,
    CASE WHEN max(CASE WHEN IsMemoryOptimized = 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY FileSource, RecordType) = 1 THEN 'Y' ELSE 'N' END AS is_memory_optimized
  FROM dict_columns WHERE VersionNumber = 242 AND SourceEnvironment = 'MAIN'),
dw AS (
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
),
live AS (SELECT * FROM dw WHERE is_history_table IS DISTINCT FROM 'Y'),
dc AS (
  SELECT file_source, column_name,
    min(struct_pack(rk := row_key, t := sql_type, l := column_length, d := decimal_places)) AS f,
    max(CASE WHEN occurence_flag = 1 THEN 1 ELSE 0 END) AS occ
  FROM live WHERE column_name NOT IN ('Create_TS', 'Modify_ID', 'Modify_TS', 'OCCNO', 'RowID', 'PartitionKey', 'SOURCEDELETED', 'DTS_DTTMSP', 'HASH', 'Distributed_KEY', 'Modification_Count')
  GROUP BY file_source, column_name)
, typed AS (
SELECT file_source, column_name, f.t AS data_type, f.l AS column_length, f.d AS decimal_places,
  CASE WHEN occ = 1 THEN 'Y' ELSE 'N' END AS occurs,
  CASE WHEN upper(f.t) IN ('INT', 'SMALLINT') THEN 'int'
       WHEN upper(f.t) = 'BIGINT' THEN 'long'
       WHEN upper(f.t) IN ('VARCHAR', 'DATETIME2') THEN 'String'
       WHEN upper(f.t) = 'CHAR' THEN CASE WHEN f.l = 1 THEN 'char' ELSE 'String' END
       WHEN upper(f.t) = 'DATE' THEN 'DateType'
       WHEN upper(f.t) = 'TIME' THEN 'TimeType'
       WHEN upper(f.t) = 'DECIMAL' THEN CASE WHEN f.l = 28 THEN 'long' WHEN f.d = 0 THEN 'int' ELSE 'double' END
  END AS value_type
FROM dc
), named AS (
  SELECT *,
    CASE WHEN column_name IN ('HistoryAsOfDate', 'PurgeAfterDate') THEN column_name
         ELSE array_to_string(list_transform(list_filter(string_split(lower(column_name), '_'), lambda x: x <> ''),
                                             lambda x: upper(x[1]) || x[2:]), '') END AS java_name,
    CASE WHEN column_name IN ('DATE', 'TIME') THEN column_name || '_R' ELSE column_name END AS stage_name
  FROM typed),
acc AS (
  SELECT *, CASE WHEN stage_name IN ('HistoryAsOfDate', 'PurgeAfterDate') THEN stage_name
                 ELSE array_to_string(list_transform(list_filter(string_split(lower(stage_name), '_'), lambda x: x <> ''),
                                                     lambda x: upper(x[1]) || x[2:]), '') END AS stage_java
  FROM named)
SELECT file_source, column_name, data_type, occurs, value_type, java_name,
  CASE WHEN ends_with(stage_name, '_R') THEN stage_java[1:length(stage_java) - 1] ELSE stage_java END AS accessor_name
FROM acc
