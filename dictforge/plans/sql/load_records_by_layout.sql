-- Every field of every staging extract as its layout declares it, with what is wrong with it.
WITH ext AS (
  SELECT row_number() OVER () AS id, regexp_replace(FileSource, '_HIST$', '') AS f,
    upper(trim(coalesce(RECTYPE, ''))) AS t, * FROM legacy_records),
vals AS (
  SELECT id, 'ACCT_NAME' AS c, NULL::INTEGER AS i, ACCT_NAME AS v FROM ext
  UNION ALL SELECT id, 'AMT_0', NULL, AMT_0::VARCHAR FROM ext
  UNION ALL SELECT id, 'STATUS_CD', NULL, STATUS_CD FROM ext
  UNION ALL SELECT id, 'DATE', NULL, "DATE" FROM ext
  UNION ALL SELECT id, 'MEMO_TXT', NULL, MEMO_TXT FROM ext
  UNION ALL SELECT id, 'BLOB_B64', NULL, BLOB_B64 FROM ext
  UNION ALL SELECT id, 'OCC_QTY', unnest(range(len(OCC_QTY)))::INTEGER, unnest(OCC_QTY)::VARCHAR FROM ext
  UNION ALL SELECT id, 'OCC_PRICE', unnest(range(len(OCC_PRICE)))::INTEGER, unnest(OCC_PRICE)::VARCHAR FROM ext
  UNION ALL SELECT id, 'OCC_ITEM', unnest(range(len(OCC_ITEM)))::INTEGER, unnest(OCC_ITEM) FROM ext),
layout AS (SELECT DISTINCT * FROM staging_columns),
fields AS (
  SELECT e.FileSource, e.RECORD_KEY, v.i, l.*, coalesce(nullif(v.v, ''), l.DefaultValue) AS x
  FROM ext e JOIN layout l ON l.FileSource = e.f AND l.RecordType = e.t
  JOIN vals v ON v.id = e.id AND v.c = l.ColumnName),
typed AS (
  SELECT *, CASE
    WHEN coalesce(x, '') = '' THEN CASE WHEN DataType IN ('String', 'Character') THEN x END
    WHEN DataType = 'Integer' AND TRY_CAST(x AS DECIMAL(38, 6)) = TRY_CAST(x AS HUGEINT) THEN TRY_CAST(x AS HUGEINT)::VARCHAR
    WHEN DataType = 'NUMERIC' AND TRY_CAST(x AS DECIMAL(38, 6)) IS NOT NULL
      AND length(regexp_extract(x, '\.([0-9]*?)0*$', 1)) <= Scale
      AND length(regexp_extract(x, '^-?0*([0-9]*)', 1)) <= "Precision" - Scale
      THEN CASE Scale WHEN 0 THEN x::DECIMAL(38, 0)::VARCHAR WHEN 1 THEN x::DECIMAL(38, 1)::VARCHAR
        WHEN 2 THEN x::DECIMAL(38, 2)::VARCHAR WHEN 3 THEN x::DECIMAL(38, 3)::VARCHAR WHEN 4 THEN x::DECIMAL(38, 4)::VARCHAR END
    WHEN DataType = 'Date' AND regexp_full_match(x, '[0-9]{8}') THEN TRY_CAST(x[1:4] || '-' || x[5:6] || '-' || x[7:8] AS DATE)::VARCHAR
    WHEN DataType IN ('String', 'Character') THEN x END AS y
  FROM fields)
SELECT FileSource AS file_source, RECORD_KEY AS record_key, ColumnName AS column_name, i AS occ_index,
  CASE WHEN coalesce(x, '') <> '' OR IsNullable = 'YES' THEN y END AS value,
  CASE WHEN coalesce(x, '') = '' THEN CASE WHEN IsNullable = 'NO' THEN 'missing' END WHEN y IS NULL THEN 'invalid'
       WHEN DataType IN ('String', 'Character') AND Length >= 0 AND length(y) > Length THEN 'too_long' END AS issue
FROM typed
UNION ALL
SELECT FileSource, RECORD_KEY, NULL, NULL, NULL, 'no_layout' FROM ext e
WHERE NOT EXISTS (SELECT 1 FROM layout l WHERE l.FileSource = e.f AND l.RecordType = e.t)
