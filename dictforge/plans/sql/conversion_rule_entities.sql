-- Conversion rules as entities.
SELECT 'MAIN' AS partition_key, ConversionRule AS row_key, FunctionName AS function_name,
  RuleDescription AS rule_description, IsActive::INTEGER AS is_active
FROM conversion_rules
