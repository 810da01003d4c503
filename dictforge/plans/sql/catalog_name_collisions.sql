-- User-table names present in more than one schema.
WITH t AS (
  SELECT object_id, min(rtrim(schema_name)) AS schema_name, min(rtrim(table_name)) AS table_name
  FROM catalog_columns WHERE temporal_type_desc <> 'HISTORY_TABLE' GROUP BY object_id)
SELECT table_name, string_agg(DISTINCT schema_name, ',' ORDER BY schema_name) AS schemas,
  count(DISTINCT object_id) AS tables
FROM t GROUP BY table_name HAVING count(DISTINCT object_id) > 1
