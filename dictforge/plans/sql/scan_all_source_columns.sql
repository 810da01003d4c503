-- Staging columns of every active file of version 242 by row-key range, with their number.
WITH lookup AS (
  SELECT DISTINCT FileSource FROM dict_columns d JOIN dict_tables t ON t.TableName = d.LegacyTableName WHERE VersionNumber = 242),
files AS (
  SELECT DISTINCT FileSource FROM dict_columns WHERE VersionNumber = 242 AND IsHistoryTable = 'N' AND FileSource IN (FROM lookup)
  UNION SELECT FileSource FROM dict_columns WHERE VersionNumber = 242 AND IsHistoryTable = 'Y'),
keys AS (
  SELECT DISTINCT VersionNumber || '-' || coalesce(FileSource, '') || '-' || LegacyTableName || '-' || LegacyColumnName AS row_key
  FROM dict_columns WHERE LegacyTableName IS NOT NULL AND LegacyColumnName IS NOT NULL
    AND LegacyColumnName NOT IN ('Modification_Count', 'Distributed_KEY'))
SELECT FileSource AS file_source, row_key, count(*) OVER (PARTITION BY FileSource) AS n
FROM files JOIN keys ON row_key >= '242-' || FileSource AND row_key < '242-' || FileSource || '.'
