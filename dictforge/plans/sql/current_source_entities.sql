-- Files of the current dictionary rows with their discriminator columns, live and history parts.
WITH live_files AS (SELECT DISTINCT FileSource FROM dict_columns WHERE IsCurrent = 1 AND IsHistoryTable = 'N'),
lookup AS (
  SELECT DISTINCT d.FileSource, coalesce(r.RecTypeColumnName, 'No Rectype') AS rectype
  FROM dict_columns d
  JOIN dict_tables t ON t.TableName = d.LegacyTableName
  LEFT JOIN dict_rectypes r ON r.DataDictionaryTableId = t.Id
  WHERE d.IsCurrent = 1),
hist_files AS (SELECT DISTINCT FileSource FROM dict_columns WHERE IsCurrent = 1 AND IsHistoryTable = 'Y'),
typed AS (SELECT DISTINCT FileSource FROM dict_columns WHERE IsHistoryTable = 'Y' AND RecordType IS NOT NULL)
SELECT 'MAIN' AS partition_key, f.FileSource AS row_key, l.rectype, true AS is_active
FROM live_files f JOIN lookup l ON l.FileSource = f.FileSource
UNION
SELECT 'MAIN', h.FileSource, CASE WHEN t.FileSource IS NOT NULL THEN 'RECTYPE' ELSE 'No Rectype' END, true
FROM hist_files h LEFT JOIN typed t ON t.FileSource = h.FileSource
