-- Rule function and type override of every row of version 242.
SELECT d.dd_id, coalesce(r.FunctionName, 'No Rule') AS translation_rule,
       upper(CASE WHEN o.Filesource IS NOT NULL THEN o.Datatype ELSE d.SqlType END) AS java_data_type
FROM dict_columns d
LEFT JOIN conversion_rules r ON r.ConversionRule = d.TranslationRule
LEFT JOIN type_overrides o ON o.Filesource = d.FileSource AND o.ColumnName = d.ColumnName
WHERE d.VersionNumber = 242
