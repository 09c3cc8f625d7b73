SELECT column_name, value AS spelling, row_count,
       first(value) OVER (
           PARTITION BY column_name,
                        lower(regexp_replace(value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
           ORDER BY row_count DESC, value) AS usual_spelling
FROM (SELECT *, count(*) AS row_count FROM {{survey_cells}} GROUP BY ALL)
WHERE column_name IN ('work_location', 'industry', 'region', 'mental_health_condition',
                      'physical_activity')
QUALIFY spelling <> usual_spelling
