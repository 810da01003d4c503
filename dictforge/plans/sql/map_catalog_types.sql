-- Logical layout type per catalog column, first matching rule.
WITH c AS (
  SELECT object_id, column_id, upper(rtrim(data_type)) AS t
  FROM catalog_columns
  WHERE object_id IN (SELECT object_id FROM catalog_columns WHERE temporal_type_desc <> 'HISTORY_TABLE'))
SELECT object_id, column_id, t AS data_type,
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
       ELSE t END AS logical_type
FROM c
