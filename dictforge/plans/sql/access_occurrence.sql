-- Occurrence 2 (from 0) of the quantity and price groups, and the quantity group with it set to 0.
WITH latest AS (SELECT * FROM (SELECT *, coalesce(Modify_TS, Create_TS) AS effective_ts, row_number() OVER (PARTITION BY FileSource, RECORD_KEY ORDER BY coalesce(Modify_TS, Create_TS) DESC NULLS LAST, DTS_DTTMSP DESC NULLS LAST, Modify_ID DESC NULLS LAST, ACCT_NAME DESC NULLS LAST) AS rn FROM legacy_records) WHERE rn = 1)
SELECT FileSource AS file_source, RECORD_KEY AS record_key, OCC_QTY[3] AS qty_at, OCC_PRICE[3] AS price_at,
  CASE WHEN len(OCC_QTY) > 2 THEN list_transform(OCC_QTY, lambda x, i: CASE WHEN i = 3 THEN 0 ELSE x END)
       ELSE OCC_QTY END AS occ_qty_set
FROM latest
