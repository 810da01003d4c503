-- Latest state of each staging record after the whole stream.
WITH latest AS (SELECT * FROM (SELECT *, coalesce(Modify_TS, Create_TS) AS effective_ts, row_number() OVER (PARTITION BY FileSource, RECORD_KEY ORDER BY coalesce(Modify_TS, Create_TS) DESC NULLS LAST, DTS_DTTMSP DESC NULLS LAST, Modify_ID DESC NULLS LAST, ACCT_NAME DESC NULLS LAST) AS rn FROM legacy_records) WHERE rn = 1)
SELECT FileSource AS file_source, RECORD_KEY AS record_key, effective_ts, SOURCEDELETED AS is_deleted,
  Modify_ID AS modify_id
FROM latest
