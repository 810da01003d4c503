-- Rows stored per target table: one per live record in its base table, one per occurrence in its child table.
WITH latest AS (SELECT * FROM (SELECT *, coalesce(Modify_TS, Create_TS) AS effective_ts, row_number() OVER (PARTITION BY FileSource, RECORD_KEY ORDER BY coalesce(Modify_TS, Create_TS) DESC NULLS LAST, DTS_DTTMSP DESC NULLS LAST, Modify_ID DESC NULLS LAST, ACCT_NAME DESC NULLS LAST) AS rn FROM legacy_records) WHERE rn = 1),
r AS (
  SELECT *, CASE WHEN ends_with(FileSource, '_HIST') THEN FileSource[1:length(FileSource) - 5] ELSE FileSource END AS f,
    ends_with(FileSource, '_HIST') AS h, upper(trim(RECTYPE)) AS rt,
    greatest(coalesce(len(OCC_QTY), 0), coalesce(len(OCC_PRICE), 0), coalesce(len(OCC_ITEM), 0)) AS n
  FROM latest WHERE NOT coalesce(SOURCEDELETED, false)),
b AS (SELECT *, f || CASE WHEN rt IS NOT NULL AND rt <> '' THEN '_' || rt ELSE '' END
                  || CASE WHEN h THEN '_HIST' ELSE '' END AS base_table FROM r)
SELECT base_table AS target_table, count(*) AS rows FROM b GROUP BY base_table
UNION ALL
SELECT base_table || '_REOCCUR', sum(n)::BIGINT FROM b WHERE n > 0 GROUP BY base_table
