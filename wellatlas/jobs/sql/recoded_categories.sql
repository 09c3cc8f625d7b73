SELECT column_name,
       CASE WHEN value IS DISTINCT FROM 'None' THEN value
            WHEN column_name = 'physical_activity' THEN 'Não faz'
            ELSE 'Nenhuma' END AS category,
       count(*) AS row_count
FROM {{survey_cells}}
WHERE column_name IN ('mental_health_condition', 'physical_activity')
GROUP BY ALL
