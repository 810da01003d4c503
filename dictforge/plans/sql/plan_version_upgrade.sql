-- Warehouse tables that differ between versions 242 and 243, with the records stored in them.
WITH latest AS (SELECT * FROM (SELECT *, coalesce(Modify_TS, Create_TS) AS effective_ts, row_number() OVER (PARTITION BY FileSource, RECORD_KEY ORDER BY coalesce(Modify_TS, Create_TS) DESC NULLS LAST, DTS_DTTMSP DESC NULLS LAST, Modify_ID DESC NULLS LAST, ACCT_NAME DESC NULLS LAST) AS rn FROM legacy_records) WHERE rn = 1),
r AS (
  SELECT *, CASE WHEN ends_with(FileSource, '_HIST') THEN FileSource[1:length(FileSource) - 5] ELSE FileSource END AS f,
    ends_with(FileSource, '_HIST') AS h, upper(trim(RECTYPE)) AS rt,
    greatest(coalesce(len(OCC_QTY), 0), coalesce(len(OCC_PRICE), 0), coalesce(len(OCC_ITEM), 0)) AS n
  FROM latest WHERE NOT coalesce(SOURCEDELETED, false)),
b AS (SELECT *, f || CASE WHEN rt IS NOT NULL AND rt <> '' THEN '_' || rt ELSE '' END
                  || CASE WHEN h THEN '_HIST' ELSE '' END AS base_table FROM r),
stored AS (
  SELECT FileSource, base_table AS TableName, count(*) AS rows FROM b GROUP BY ALL
  UNION ALL SELECT FileSource, base_table || '_REOCCUR', sum(n) FROM b WHERE n > 0 GROUP BY ALL),
cols AS (
  SELECT FileSource, TableName, ColumnName, bool_or(VersionNumber = 242) AS a, bool_or(VersionNumber = 243) AS b,
    list_sort(list_distinct(list(upper(MfdEasyDataType)) FILTER (VersionNumber = 242))) AS ta,
    list_sort(list_distinct(list(upper(MfdEasyDataType)) FILTER (VersionNumber = 243))) AS tb
  FROM dict_columns WHERE VersionNumber IN (242, 243) GROUP BY ALL),
changes AS (
  SELECT FileSource, TableName, CASE WHEN NOT bool_or(a) THEN 'new' WHEN NOT bool_or(b) THEN 'dropped' ELSE 'altered' END AS change,
    count(*) FILTER (NOT a) AS added, count(*) FILTER (NOT b) AS removed, count(*) FILTER (a AND b AND ta IS DISTINCT FROM tb) AS retyped
  FROM cols GROUP BY ALL)
SELECT FileSource AS file_source, TableName AS table_name, change, added, removed, retyped, coalesce(rows, 0)::BIGINT AS stored_rows
FROM changes LEFT JOIN stored USING (FileSource, TableName) WHERE added + removed + retyped > 0
