-- Warehouse and staging row keys of every dictionary row.
SELECT dd_id,
  coalesce(VersionNumber::VARCHAR, '') || '-' || coalesce(FileSource, '') || '-' || coalesce(TableName, '') || '-' ||
    coalesce(CASE WHEN SequenceNumber BETWEEN 0 AND 999 THEN lpad(SequenceNumber::VARCHAR, 3, '0')
                  ELSE SequenceNumber::VARCHAR END, '') AS dw_key,
  coalesce(VersionNumber::VARCHAR, '') || '-' || coalesce(FileSource, '') || '-' || coalesce(LegacyTableName, '') || '-' ||
    coalesce(LegacyColumnName, '') AS stage_key
FROM dict_columns
