-- User tables of the catalog, without temporal history tables.
SELECT object_id, min(rtrim(schema_name)) AS schema_name, min(rtrim(table_name)) AS table_name,
       min(temporal_type_desc) AS temporal_type_desc
FROM catalog_columns
WHERE temporal_type_desc <> 'HISTORY_TABLE'
GROUP BY object_id
