-- Non-repeating rows of version 242 flagged when their file and record type repeat elsewhere.
WITH v AS (SELECT *, CASE WHEN RecordType IS NULL OR RecordType = '' THEN 'No Rectype' ELSE RecordType END AS rt
           FROM dict_columns WHERE VersionNumber = 242)
SELECT a.dd_id, EXISTS (SELECT 1 FROM v b WHERE b.FileSource = a.FileSource AND b.rt = a.rt AND b.OccurenceFlag = 1)
       AS has_sibling
FROM v a WHERE a.OccurenceFlag = 0
