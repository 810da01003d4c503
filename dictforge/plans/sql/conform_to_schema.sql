-- Raw staging fields cast to declared types with declared defaults.
SELECT FileSource AS file_source, RECORD_KEY AS record_key,
  CASE WHEN regexp_full_match("DATE", '[0-9]{8}') THEN try_strptime("DATE", '%Y%m%d')::DATE END AS record_date,
  CASE WHEN STATUS_CD IS NULL OR STATUS_CD = '' THEN 'A' ELSE STATUS_CD END AS status_cd,
  coalesce(Modify_TS, TIMESTAMP '2023-01-01 00:00:00') AS modify_ts, AMT_0 AS amt_0, Modify_ID AS modify_id
FROM legacy_records
