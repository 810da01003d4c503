-- Active live sources of version 242.
WITH live_files AS (SELECT DISTINCT FileSource FROM dict_columns WHERE VersionNumber = 242 AND IsHistoryTable = 'N'),
lookup AS (
  SELECT DISTINCT d.FileSource, coalesce(r.RecTypeColumnName, 'No Rectype') AS rectype
  FROM dict_columns d
  JOIN dict_tables t ON t.TableName = d.LegacyTableName
  LEFT JOIN dict_rectypes r ON r.DataDictionaryTableId = t.Id
  WHERE d.VersionNumber = 242),
hist_files AS (SELECT DISTINCT FileSource FROM dict_columns WHERE VersionNumber = 242 AND IsHistoryTable = 'Y'),
typed AS (SELECT DISTINCT FileSource FROM dict_columns WHERE IsHistoryTable = 'Y' AND RecordType IS NOT NULL),
src AS (
  SELECT f.FileSource AS row_key, l.rectype FROM live_files f JOIN lookup l ON l.FileSource = f.FileSource
  UNION ALL
  SELECT h.FileSource, CASE WHEN t.FileSource IS NOT NULL THEN 'RECTYPE' ELSE 'No Rectype' END
  FROM hist_files h LEFT JOIN typed t ON t.FileSource = h.FileSource)
SELECT row_key AS file_source, rectype FROM src WHERE NOT ends_with(row_key, '_HIST')
