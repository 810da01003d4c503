-- The narrowest column layout that holds all extracts of each file and record type.
WITH ext AS (SELECT regexp_replace(FileSource, '_HIST$', '') AS f, upper(trim(coalesce(RECTYPE, ''))) AS t, * FROM legacy_records),
vals AS (
  SELECT f, t, 'ACCT_NAME' AS c, ACCT_NAME AS v FROM ext UNION ALL SELECT f, t, 'AMT_0', AMT_0::VARCHAR FROM ext
  UNION ALL SELECT f, t, 'STATUS_CD', STATUS_CD FROM ext UNION ALL SELECT f, t, 'DATE', "DATE" FROM ext
  UNION ALL SELECT f, t, 'MEMO_TXT', MEMO_TXT FROM ext UNION ALL SELECT f, t, 'BLOB_B64', BLOB_B64 FROM ext
  UNION ALL SELECT f, t, 'OCC_QTY', unnest(OCC_QTY)::VARCHAR FROM ext
  UNION ALL SELECT f, t, 'OCC_PRICE', unnest(OCC_PRICE)::VARCHAR FROM ext UNION ALL SELECT f, t, 'OCC_ITEM', unnest(OCC_ITEM) FROM ext),
fields AS (SELECT DISTINCT f, t, unnest(['ACCT_NAME', 'AMT_0', 'STATUS_CD', 'DATE', 'MEMO_TXT', 'BLOB_B64', 'OCC_QTY', 'OCC_PRICE', 'OCC_ITEM']) AS c FROM ext),
found AS (
  SELECT f, t, c, count(*) FILTER (coalesce(v, '') = '') AS empty, count(*) FILTER (v <> '') AS n, max(length(v)) AS longest,
    bool_and(regexp_full_match(v, '[0-9]{8}') AND TRY_CAST(v[1:4] || '-' || v[5:6] || '-' || v[7:8] AS DATE) IS NOT NULL) FILTER (v <> '') AS is_date,
    bool_and(regexp_full_match(v, '0|-?[1-9][0-9]{0,17}')) FILTER (v <> '') AS is_whole,
    bool_and(regexp_full_match(v, '-?(0|[1-9][0-9]*)(\.[0-9]+)?')) FILTER (v <> '') AS is_number,
    max(length(regexp_extract(v, '\.([0-9]+)$', 1))) AS fraction, max(length(regexp_extract(v, '^-?([0-9]+)', 1))) AS whole
  FROM vals GROUP BY ALL),
typed AS (SELECT *, CASE WHEN coalesce(n, 0) = 0 THEN 'String' WHEN is_date THEN 'Date' WHEN is_whole THEN 'Integer'
                         WHEN is_number THEN 'NUMERIC' ELSE 'String' END AS data_type FROM fields LEFT JOIN found USING (f, t, c))
SELECT f AS file_source, t AS record_type, c AS column_name, data_type,
  CASE WHEN data_type = 'String' AND n > 0 THEN longest ELSE -1 END::INTEGER AS length,
  CASE WHEN data_type = 'NUMERIC' THEN whole + fraction ELSE 0 END::INTEGER AS "precision",
  CASE WHEN data_type = 'NUMERIC' THEN fraction ELSE 0 END::INTEGER AS scale, CASE WHEN empty > 0 THEN 'YES' ELSE 'NO' END AS is_nullable
FROM typed
