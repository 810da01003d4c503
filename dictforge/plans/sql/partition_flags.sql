-- Group-wide flags of the rows of version 242 in MAIN.
WITH v AS (SELECT * FROM dict_columns WHERE VersionNumber = 242 AND SourceEnvironment = 'MAIN')
SELECT dd_id,
  CASE WHEN max(CASE WHEN ends_with(TableName, 'REOCCUR') THEN 1 ELSE 0 END)
            OVER (PARTITION BY FileSource, RecordType) = 1 THEN 'Y' ELSE 'N' END AS rectype_reoccur_yn,
  CASE WHEN max(CASE WHEN ends_with(LegacyTableName, 'REOCCUR') THEN 1 ELSE 0 END)
            OVER (PARTITION BY FileSource) = 1 THEN 'Y' ELSE 'N' END AS stage_reoccur_yn,
  CASE WHEN max(CASE WHEN IsMemoryOptimized = 1 THEN 1 ELSE 0 END)
            OVER (PARTITION BY FileSource, RecordType) = 1 THEN 'Y' ELSE 'N' END AS is_memory_optimized
FROM v
