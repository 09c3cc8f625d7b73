SELECT column_name, count(text) AS present,
       count(*) FILTER (regexp_full_match(text, '\s*[+-]?\d+\s*')) AS integers,
       count(number) - integers AS other_numbers,
       present - count(number) AS texts,
       CASE WHEN texts > 0 THEN 'string'
            WHEN integers > 0 AND other_numbers = 0 THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM (DESCRIBE survey_responses)
LEFT JOIN (FROM {{export_cells}} WHERE text NOT IN {{missing_markers}}) USING (column_name)
GROUP BY column_name
