-- Violations per staging layout constraint over all raw extracts.
WITH c AS (
  SELECT
    (SELECT count(*) FROM (SELECT 1 FROM legacy_records GROUP BY FileSource, RECORD_KEY HAVING count(*) > 1)) AS key_repeated,
    count(*) FILTER (WHERE Modify_TS IS NULL) AS required_modify_ts,
    count(*) FILTER (WHERE length(Modify_ID) > 20) AS length_modify_id,
    count(*) FILTER (WHERE length(ACCT_NAME) > 40) AS length_acct_name,
    count(*) FILTER (WHERE "DATE" IS NULL OR NOT regexp_full_match("DATE", '[0-9]{8}')
                       OR try_strptime("DATE", '%Y%m%d') IS NULL) AS invalid_date,
    count(*) FILTER (WHERE NOT (coalesce(len(OCC_QTY), 0) = coalesce(len(OCC_PRICE), 0)
                            AND coalesce(len(OCC_PRICE), 0) = coalesce(len(OCC_ITEM), 0))) AS ragged_group
  FROM legacy_records)
SELECT 'key_repeated' AS constraint_name, key_repeated AS violations FROM c
UNION ALL SELECT 'required_modify_ts', required_modify_ts FROM c
UNION ALL SELECT 'length_modify_id', length_modify_id FROM c
UNION ALL SELECT 'length_acct_name', length_acct_name FROM c
UNION ALL SELECT 'invalid_date', invalid_date FROM c
UNION ALL SELECT 'ragged_group', ragged_group FROM c
