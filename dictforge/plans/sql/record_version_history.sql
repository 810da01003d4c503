-- Every version of each staging record with the time span in which it was valid.
WITH ranked AS (
  SELECT *, coalesce(Modify_TS, Create_TS) AS ts,
    row_number() OVER (PARTITION BY FileSource, RECORD_KEY, coalesce(Modify_TS, Create_TS)
                       ORDER BY DTS_DTTMSP DESC NULLS LAST, Modify_ID DESC NULLS LAST, ACCT_NAME DESC NULLS LAST) AS rn
  FROM legacy_records)
SELECT FileSource AS file_source, RECORD_KEY AS record_key, row_number() OVER w::INTEGER AS version_no, ts AS valid_from,
  lead(ts) OVER w AS valid_to, RECTYPE AS rectype, ACCT_NAME AS acct_name, AMT_0 AS amt_0, SOURCEDELETED AS is_deleted,
  Modify_ID AS modify_id
FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY FileSource, RECORD_KEY ORDER BY ts)
