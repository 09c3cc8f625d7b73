SELECT region, sex, codigo, nullif(avg(number), 'nan') AS mean_value
FROM {{indicator_readings}}
WHERE region IS NOT NULL AND sex IS NOT NULL
GROUP BY ALL
