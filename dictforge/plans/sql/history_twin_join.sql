-- Live rows of version 242 with their history twins.
SELECT d.dd_id, t.dd_id AS twin_dd_id, t.TableName AS history_table_name
FROM (SELECT * FROM dict_columns WHERE VersionNumber = 242) d
LEFT JOIN dict_columns t
  ON t.FileSource = d.FileSource || '_HIST' AND t.ColumnName = d.ColumnName
 AND t.OccurenceFlag = d.OccurenceFlag AND t.VersionNumber = d.VersionNumber
 AND coalesce(t.RecordType, 'blank') = coalesce(d.RecordType, 'blank')
 AND d.HasHistoryGroup = 'Y' AND t.IsHistoryTable = 'Y'
