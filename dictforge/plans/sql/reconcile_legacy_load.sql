-- What became of the raw extracts of each file, with control totals of what a complete load stores.
WITH latest AS (
  SELECT *, greatest(coalesce(len(OCC_QTY), 0), coalesce(len(OCC_PRICE), 0), coalesce(len(OCC_ITEM), 0)) AS n,
    coalesce(SOURCEDELETED, false) AS gone
  FROM (SELECT *, row_number() OVER (PARTITION BY FileSource, RECORD_KEY ORDER BY coalesce(Modify_TS, Create_TS) DESC NULLS LAST,
    DTS_DTTMSP DESC NULLS LAST, Modify_ID DESC NULLS LAST, ACCT_NAME DESC NULLS LAST) AS rn FROM legacy_records) WHERE rn = 1),
extracts AS (SELECT FileSource, count(*) AS extracts FROM legacy_records GROUP BY ALL)
SELECT FileSource AS file_source, extracts, extracts - count(*) AS superseded, count(*) FILTER (gone) AS deleted,
  count(*) FILTER (NOT gone) AS stored, 0::BIGINT AS missing, coalesce(sum(n) FILTER (NOT gone), 0)::BIGINT AS occurrences,
  coalesce(sum(AMT_0) FILTER (NOT gone), 0)::DECIMAL(28, 2) AS amount_total
FROM latest JOIN extracts USING (FileSource) GROUP BY FileSource, extracts
