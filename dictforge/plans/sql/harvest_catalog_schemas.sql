-- Normalised layout of every user table, keyed by schema, table and column id.
WITH c AS (
  SELECT rtrim(schema_name) AS schema_name, rtrim(table_name) AS table_name, column_id,
         rtrim(column_name) AS column_name, upper(rtrim(data_type)) AS t, max_length, "precision", scale,
         CASE WHEN upper(rtrim(column_default)) = 'NONE' THEN NULL ELSE upper(rtrim(column_default)) END AS column_default,
         is_nullable = 'NO' AS required
  FROM catalog_columns
  WHERE object_id IN (SELECT object_id FROM catalog_columns WHERE temporal_type_desc <> 'HISTORY_TABLE'))
SELECT schema_name, table_name, column_id, column_name,
  CASE WHEN starts_with(t, 'NVARCHAR') THEN 'String'
       WHEN ends_with(t, 'INT') OR ends_with(t, 'IDENTITY') THEN 'Integer'
       WHEN starts_with(t, 'DATETIME') THEN 'Datetime'
       WHEN starts_with(t, 'NUMERIC') OR starts_with(t, 'DECIMAL') THEN 'NUMERIC'
       WHEN starts_with(t, 'SMALLMONEY') OR starts_with(t, 'MONEY') THEN 'Float'
       WHEN starts_with(t, 'NCHAR') OR starts_with(t, 'CHAR') THEN 'Character'
       WHEN starts_with(t, 'VARCHAR') THEN 'String'
       WHEN t = 'FLAG' THEN 'Boolean'
       WHEN t = 'NAME' THEN 'String'
       WHEN t = 'UNIQUEIDENTIFIER' THEN 'Guid'
       ELSE t END AS logical_type,
  max_length, "precision", scale, column_default, required
FROM c
