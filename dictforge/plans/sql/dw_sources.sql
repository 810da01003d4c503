-- Distinct non-repeating warehouse tables of version 242.
WITH v AS (
  SELECT *, CASE WHEN RecordType IS NULL OR RecordType = '' THEN 'No Rectype' ELSE RecordType END AS rt,
    CASE WHEN RecordTypeTranslated IS NULL OR RecordTypeTranslated = '' THEN 'No Rectype Value'
         ELSE RecordTypeTranslated END AS rv
  FROM dict_columns WHERE VersionNumber = 242)
SELECT DISTINCT 'MAIN' AS partition_key, '242-' || a.FileSource || '-' || a.rv AS row_key, a.rt AS record_type,
  a.rv AS rectype_value, a.MfdSchemaName AS dw_schema_name,
  CASE WHEN EXISTS (SELECT 1 FROM v b WHERE b.FileSource = a.FileSource AND b.rt = a.rt AND b.OccurenceFlag = 1)
       THEN 1 ELSE 0 END AS dw_rectype_reoccur,
  a.TableName AS table_name, a.IsHistoryTable AS is_history_table
FROM v a WHERE a.OccurenceFlag = 0
