-- Rule names of the rules table and the dictionary, with usage and status.
WITH named AS (
  SELECT TranslationRule AS rule, count(*) AS rows, count(DISTINCT VersionNumber) AS versions
  FROM dict_columns WHERE TranslationRule IS NOT NULL GROUP BY TranslationRule),
known AS (SELECT ConversionRule AS rule, IsActive::INTEGER AS is_active FROM conversion_rules)
SELECT coalesce(k.rule, n.rule) AS rule, k.is_active, coalesce(n.rows, 0) AS rows, coalesce(n.versions, 0) AS versions,
  CASE WHEN n.rule IS NULL THEN 'unused' WHEN k.rule IS NULL THEN 'unknown'
       WHEN k.is_active = 1 THEN 'active' ELSE 'inactive' END AS status
FROM known k FULL OUTER JOIN named n ON n.rule = k.rule
