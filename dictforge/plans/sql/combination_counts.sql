-- Rows per record type and history flag, nulls dropped.
SELECT RecordType AS record_type, IsHistoryTable AS is_history_table, count(*) AS count
FROM dict_columns WHERE RecordType IS NOT NULL AND IsHistoryTable IS NOT NULL
GROUP BY RecordType, IsHistoryTable
