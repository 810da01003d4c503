-- Rows kept by the record profile and by the staging profile.
SELECT dd_id, 'record' AS profile FROM dict_columns
WHERE IsHistoryTable <> 'Y'
  AND ColumnName NOT IN ('Create_TS', 'Modify_ID', 'Modify_TS', 'OCCNO', 'RowID', 'PartitionKey',
                         'SOURCEDELETED', 'DTS_DTTMSP', 'HASH', 'Distributed_KEY', 'Modification_Count')
UNION ALL
SELECT dd_id, 'stage' AS profile FROM dict_columns
WHERE LegacyColumnName NOT IN ('Create_TS', 'Modify_ID', 'Modify_TS', 'OCCNO', 'RowID', 'PartitionKey',
                               'SOURCEDELETED', 'DTS_DTTMSP', 'HASH', 'Distributed_KEY', 'Modification_Count',
                               'HistoryAsOfDate', 'PurgeAfterDate')
  AND NOT ends_with(LegacyColumnName, 'RECORD_KEY')
