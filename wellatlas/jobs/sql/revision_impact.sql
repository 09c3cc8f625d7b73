WITH merged AS MATERIALIZED {{upsert_indicators}}
SELECT region, codigo, updated, inserted, mean_before, mean_after
FROM (WITH indicator_rows AS (FROM merged)
      SELECT region, codigo, count(*) FILTER (outcome = 'updated') AS updated,
             count(*) FILTER (outcome = 'inserted') AS inserted, avg(reading) AS mean_after
      FROM {{usable_readings}}
      GROUP BY region, codigo)
LEFT JOIN (SELECT region, codigo, avg(reading) AS mean_before FROM {{usable_readings}} GROUP BY ALL)
    USING (region, codigo)
