-- Staging layouts of version 242 as derived from the published entity tables.
WITH se AS (WITH d AS (
  SELECT DISTINCT FileSource,
    '242-' || coalesce(FileSource, '') || '-' || LegacyTableName || '-' || LegacyColumnName AS row_key,
    LegacyTableName AS stage_table_name, LegacyColumnName AS stage_column_name,
    upper(LegacyEasyDataType) AS stage_easy_data_type, IsBase64 AS is_base64, IsHistoryTable AS is_history,
    MfdSchemaName AS mfd_schema_name
  FROM dict_columns
  WHERE VersionNumber = 242 AND LegacyTableName IS NOT NULL AND LegacyColumnName IS NOT NULL
    AND LegacyColumnName NOT IN ('Modification_Count', 'Distributed_KEY'))
SELECT 'MAIN' AS partition_key, row_key, 'Legacy' AS schema_name, stage_table_name, stage_column_name,
  stage_easy_data_type, is_base64, is_history, mfd_schema_name,
  row_number() OVER (PARTITION BY FileSource, stage_table_name
                     ORDER BY stage_column_name NULLS FIRST, stage_easy_data_type NULLS FIRST,
                              is_base64 NULLS FIRST, is_history NULLS FIRST, mfd_schema_name NULLS FIRST)::INTEGER
    AS sequence_number
FROM d),
src AS (WITH live_files AS (SELECT DISTINCT FileSource FROM dict_columns WHERE VersionNumber = 242 AND IsHistoryTable = 'N'),
lookup AS (
  SELECT DISTINCT d.FileSource, coalesce(r.RecTypeColumnName, 'No Rectype') AS rectype
  FROM dict_columns d
  JOIN dict_tables t ON t.TableName = d.LegacyTableName
  LEFT JOIN dict_rectypes r ON r.DataDictionaryTableId = t.Id
  WHERE d.VersionNumber = 242),
hist_files AS (SELECT DISTINCT FileSource FROM dict_columns WHERE VersionNumber = 242 AND IsHistoryTable = 'Y'),
typed AS (SELECT DISTINCT FileSource FROM dict_columns WHERE IsHistoryTable = 'Y' AND RecordType IS NOT NULL)
SELECT 'MAIN-242' AS partition_key, f.FileSource AS row_key, l.rectype, true AS is_active
FROM live_files f JOIN lookup l ON l.FileSource = f.FileSource
UNION ALL
SELECT 'MAIN-242', h.FileSource, CASE WHEN t.FileSource IS NOT NULL THEN 'RECTYPE' ELSE 'No Rectype' END, true
FROM hist_files h LEFT JOIN typed t ON t.FileSource = h.FileSource),
files AS (
  SELECT row_key AS file_source, max(rectype) FILTER (rectype <> 'No Rectype') AS disc
  FROM src WHERE NOT ends_with(row_key, '_HIST') GROUP BY ALL),
cols AS (
  SELECT * FROM (
    SELECT substr(row_key, 5, length(row_key) - 6 - length(stage_table_name) - length(stage_column_name)) AS file_source,
      stage_table_name AS item_name, stage_column_name AS c, upper(stage_easy_data_type) AS t, is_base64,
      row_number() OVER (PARTITION BY row_key ORDER BY sequence_number DESC) AS rn,
      NOT ends_with(stage_column_name, 'RECORD_KEY') AND stage_column_name NOT IN ('Create_TS', 'Modify_ID', 'Modify_TS',
        'OCCNO', 'RowID', 'PartitionKey', 'SOURCEDELETED', 'DTS_DTTMSP', 'HASH', 'Distributed_KEY', 'Modification_Count',
        'HistoryAsOfDate', 'PurgeAfterDate') AS payload
    FROM se) WHERE rn = 1),
items AS (
  SELECT file_source, item_name, ends_with(item_name, '_REOCCUR') AS is_child, any_value(disc) AS disc
  FROM cols JOIN files USING (file_source) GROUP BY ALL HAVING bool_or(payload) OR NOT ends_with(item_name, '_REOCCUR')),
entries AS (
  SELECT file_source, item_name, 1 AS seg, '' AS k, CASE WHEN is_child THEN file_source || '_' ELSE '' END || 'RECORD_KEY' AS column_name,
    'NUMERIC' AS data_type, NULL::INTEGER AS length, 30 AS "precision", 0 AS scale, 0 AS is_base64 FROM items
  UNION ALL SELECT file_source, item_name, 2, '', 'DTS_DTTMSP', 'Integer', NULL, NULL, NULL, 0 FROM items
  UNION ALL SELECT file_source, item_name, 3, '', disc, 'String', 255, NULL, NULL, 0 FROM items WHERE disc IS NOT NULL
  UNION ALL
  SELECT file_source, item_name, 4, c, CASE WHEN c IN ('DATE', 'TIME') THEN c || '_R' ELSE c END,
    CASE WHEN starts_with(t, 'VARCHAR') THEN 'String' WHEN ends_with(t, 'INT') THEN 'Integer'
         WHEN starts_with(t, 'DATETIME') THEN 'Datetime' WHEN starts_with(t, 'NUMERIC') THEN 'NUMERIC' END,
    CASE WHEN starts_with(t, 'VARCHAR') THEN CASE WHEN ends_with(t, 'MAX)') THEN -1 ELSE 255 END END,
    CASE WHEN starts_with(t, 'VARCHAR') OR ends_with(t, 'INT') THEN NULL
         WHEN starts_with(t, 'DATETIME') THEN 7 WHEN starts_with(t, 'NUMERIC') THEN 30 END,
    CASE WHEN starts_with(t, 'VARCHAR') OR ends_with(t, 'INT') OR starts_with(t, 'DATETIME') THEN NULL
         WHEN starts_with(t, 'NUMERIC') THEN 0 END, is_base64
  FROM cols JOIN items USING (file_source, item_name) WHERE payload
  UNION ALL SELECT file_source, item_name, 5, '', 'SOURCEDELETED', 'Boolean', NULL, NULL, NULL, 0 FROM items
  UNION ALL SELECT file_source, item_name, 6, '', 'Create_TS', 'Datetime', NULL, 7, NULL, 0 FROM items
  UNION ALL SELECT file_source, item_name, 7, '', 'Modify_TS', 'Datetime', NULL, 7, NULL, 0 FROM items
  UNION ALL SELECT file_source, item_name, 8, '', 'Modify_ID', 'String', 20, NULL, NULL, 0 FROM items)
SELECT file_source, item_name, ends_with(item_name, '_REOCCUR') AS is_child,
  row_number() OVER (PARTITION BY file_source, item_name ORDER BY seg, k)::INTEGER AS position,
  column_name, data_type, length, "precision", scale, is_base64
FROM entries
