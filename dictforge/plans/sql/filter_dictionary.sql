-- Dictionary rows of version 242 with a staging table and a kept staging column.
SELECT dd_id, FileSource AS file_source, LegacyTableName AS legacy_table_name, LegacyColumnName AS legacy_column_name
FROM dict_columns
WHERE VersionNumber = 242 AND LegacyTableName IS NOT NULL AND LegacyColumnName IS NOT NULL
  AND LegacyColumnName NOT IN ('Modification_Count', 'Distributed_KEY')
  AND LegacyColumnName NOT LIKE '%RECORD_KEY'
