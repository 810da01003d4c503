-- Distinct files and translated record types of version 242.
SELECT DISTINCT FileSource AS file_source,
  CASE WHEN RecordTypeTranslated IS NULL OR RecordTypeTranslated = '' THEN 'No Rectype Value'
       ELSE RecordTypeTranslated END AS rectype_value
FROM dict_columns WHERE VersionNumber = 242
