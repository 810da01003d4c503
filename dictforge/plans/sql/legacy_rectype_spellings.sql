-- Discriminator spellings per file that normalise to the same record type.
WITH s AS (
  SELECT FileSource AS file_source, upper(trim(RECTYPE)) AS rectype, RECTYPE AS spelling, count(*) AS n
  FROM legacy_records WHERE upper(trim(RECTYPE)) <> ''
  GROUP BY ALL)
SELECT file_source, rectype, string_agg('[' || spelling || ']', ',' ORDER BY '[' || spelling || ']') AS spellings,
  sum(n) AS rows
FROM s GROUP BY file_source, rectype HAVING count(*) > 1
