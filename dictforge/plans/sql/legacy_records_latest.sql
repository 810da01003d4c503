-- Latest delivery of each staging record.
SELECT file_source, record_key, rectype, acct_name, amt_0, occ_qty, occ_price, occ_item, is_deleted, create_ts,
  effective_ts, modify_id
FROM (
  SELECT FileSource AS file_source, RECORD_KEY AS record_key, RECTYPE AS rectype, ACCT_NAME AS acct_name,
    AMT_0 AS amt_0, OCC_QTY AS occ_qty, OCC_PRICE AS occ_price, OCC_ITEM AS occ_item, SOURCEDELETED AS is_deleted,
    Create_TS AS create_ts, coalesce(Modify_TS, Create_TS) AS effective_ts, Modify_ID AS modify_id,
    row_number() OVER (PARTITION BY FileSource, RECORD_KEY
                       ORDER BY coalesce(Modify_TS, Create_TS) DESC NULLS LAST, DTS_DTTMSP DESC NULLS LAST,
                                Modify_ID DESC NULLS LAST, ACCT_NAME DESC NULLS LAST) AS rn
  FROM legacy_records)
WHERE rn = 1
