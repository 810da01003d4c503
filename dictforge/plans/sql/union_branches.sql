-- Live then history column lists of version 242.
SELECT 'live' AS branch, FileSource AS file_source, ColumnName AS column_name
FROM dict_columns WHERE VersionNumber = 242 AND IsHistoryTable = 'N'
UNION ALL
SELECT 'history', FileSource, ColumnName
FROM dict_columns WHERE VersionNumber = 242 AND IsHistoryTable = 'Y'
