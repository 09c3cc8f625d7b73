SELECT year, codigo, nullif(avg(number), 'nan') AS mean_value
FROM {{indicator_readings}}
WHERE year IS NOT NULL
GROUP BY ALL
