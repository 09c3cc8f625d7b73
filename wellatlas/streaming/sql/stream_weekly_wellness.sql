SELECT region, date_trunc('week', timezone('UTC', submitted_at))::DATE AS week_start,
       count(*) AS row_count,
       count(*) FILTER (received_at > submitted_at + INTERVAL 24 HOURS) AS late_rows,
       avg(mental_wellness_index) AS mean_index
FROM {{scored_submissions}}
WHERE region IS NOT NULL AND submitted_at IS NOT NULL
GROUP BY ALL
