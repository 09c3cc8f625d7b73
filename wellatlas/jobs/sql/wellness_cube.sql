SELECT region, industry, work_location, count(*) AS row_count,
       avg(mental_wellness_index) AS mean_index,
       avg(CASE WHEN mental_health_condition IN ('Anxiety', 'Burnout', 'Depression') THEN 1
                WHEN mental_health_condition = 'None' THEN 0 END) AS condition_share
FROM {{scored_submissions}}
WHERE region IS NOT NULL AND industry IS NOT NULL AND work_location IS NOT NULL
GROUP BY CUBE (region, industry, work_location)
HAVING row_count > 0
