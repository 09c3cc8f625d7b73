SELECT region, count(*) AS region_rows, column_name,
       count(*) FILTER (isfinite(value) IS NOT TRUE) AS blocked_rows
FROM {{enriched_survey}}
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('_norm$|_index$|_avg$|_years$')))
GROUP BY region, column_name
HAVING blocked_rows > 0
