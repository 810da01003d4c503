-- Columns added, removed or changed in type between versions 242 and 243.
WITH t AS (
  SELECT VersionNumber AS v, FileSource, TableName, ColumnName,
    string_agg(DISTINCT upper(MfdEasyDataType), ',' ORDER BY upper(MfdEasyDataType)) AS types
  FROM dict_columns WHERE VersionNumber IN (242, 243)
  GROUP BY ALL),
a AS (SELECT * FROM t WHERE v = 242), b AS (SELECT * FROM t WHERE v = 243)
SELECT coalesce(a.FileSource, b.FileSource) AS file_source, coalesce(a.TableName, b.TableName) AS table_name,
  coalesce(a.ColumnName, b.ColumnName) AS column_name,
  CASE WHEN a.v IS NULL THEN 'added' WHEN b.v IS NULL THEN 'removed' ELSE 'changed' END AS status,
  a.types AS type_a, b.types AS type_b
FROM a FULL OUTER JOIN b
  ON a.FileSource = b.FileSource AND a.TableName = b.TableName AND a.ColumnName = b.ColumnName
WHERE a.v IS NULL OR b.v IS NULL OR a.types IS DISTINCT FROM b.types
