-- Record types with their sentinels.
SELECT dd_id,
  CASE WHEN RecordType IS NULL OR trim(RecordType) = '' OR RecordType = 'Blank Rectype' THEN 'No Rectype'
       ELSE RecordType END AS record_type,
  CASE WHEN RecordTypeTranslated IS NULL OR trim(RecordTypeTranslated) = '' THEN 'No Rectype Value'
       ELSE RecordTypeTranslated END AS rectype_value
FROM dict_columns
