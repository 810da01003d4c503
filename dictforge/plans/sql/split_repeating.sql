-- Child rows of the latest records, aligned by position across the parallel arrays.
WITH latest AS (SELECT * FROM (SELECT *, coalesce(Modify_TS, Create_TS) AS effective_ts, row_number() OVER (PARTITION BY FileSource, RECORD_KEY ORDER BY coalesce(Modify_TS, Create_TS) DESC NULLS LAST, DTS_DTTMSP DESC NULLS LAST, Modify_ID DESC NULLS LAST, ACCT_NAME DESC NULLS LAST) AS rn FROM legacy_records) WHERE rn = 1),
n AS (SELECT *, greatest(coalesce(len(OCC_QTY), 0), coalesce(len(OCC_PRICE), 0), coalesce(len(OCC_ITEM), 0)) AS n
      FROM latest)
SELECT FileSource AS file_source, RECORD_KEY AS record_key, (i - 1)::INTEGER AS occ_index,
  OCC_QTY[i] AS qty, OCC_PRICE[i] AS price, OCC_ITEM[i] AS item, SOURCEDELETED AS is_deleted,
  Create_TS AS create_ts, effective_ts, Modify_ID AS modify_id
FROM n, range(1, n + 1) AS t(i)
