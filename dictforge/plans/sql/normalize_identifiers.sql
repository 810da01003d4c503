-- Program identifiers of every distinct column name.
WITH n AS (SELECT DISTINCT ColumnName AS c FROM dict_columns),
j AS (
  SELECT c,
    CASE WHEN c IN ('HistoryAsOfDate', 'PurgeAfterDate') THEN c
         ELSE array_to_string(list_transform(list_filter(string_split(lower(c), '_'), lambda x: x <> ''),
                                             lambda x: upper(x[1]) || x[2:]), '') END AS java_name,
    CASE WHEN c IN ('DATE', 'TIME') THEN c || '_R' ELSE c END AS stage_name
  FROM n),
s AS (
  SELECT *, CASE WHEN stage_name IN ('HistoryAsOfDate', 'PurgeAfterDate') THEN stage_name
                 ELSE array_to_string(list_transform(list_filter(string_split(lower(stage_name), '_'), lambda x: x <> ''),
                                                     lambda x: upper(x[1]) || x[2:]), '') END AS stage_java
  FROM j)
SELECT c AS column_name, java_name, lower(java_name[1]) || java_name[2:] AS model_name, stage_name,
  CASE WHEN ends_with(stage_name, '_R') THEN stage_java[1:length(stage_java) - 1] ELSE stage_java END AS accessor_name
FROM s
