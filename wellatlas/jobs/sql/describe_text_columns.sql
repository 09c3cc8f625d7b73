SELECT column_name, coalesce(sum(copies), 0)::BIGINT AS n, count(value) AS distinct_count,
       first(value ORDER BY copies DESC, value) AS top_value, max(copies) AS top_count
FROM (DESCRIBE survey_responses)
LEFT JOIN (SELECT *, count(*) AS copies FROM {{survey_cells}} WHERE value IS NOT NULL GROUP BY ALL)
    USING (column_name)
WHERE column_type = 'VARCHAR'
GROUP BY column_name
