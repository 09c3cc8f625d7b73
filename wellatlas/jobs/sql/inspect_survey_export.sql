SELECT *, count(*) OVER () AS total_rows, 15 AS total_columns
FROM {{read_survey_export}}
ORDER BY record_no
LIMIT 20
