-- Cleaned column descriptors of the listed tables.
SELECT object_id, rtrim(schema_name) AS schema_name, rtrim(table_name) AS table_name, column_id,
       rtrim(column_name) AS column_name, upper(rtrim(data_type)) AS data_type, "precision", max_length, scale,
       CASE WHEN upper(rtrim(column_default)) = 'NONE' THEN NULL ELSE upper(rtrim(column_default)) END AS column_default,
       is_nullable
FROM catalog_columns
WHERE object_id IN (SELECT object_id FROM catalog_columns WHERE temporal_type_desc <> 'HISTORY_TABLE')
