SELECT country, year, max(yes_no) AS mh_3_legislation_status
FROM {{indicator_readings}}
WHERE codigo = 'MH_3' AND country IS NOT NULL AND year IS NOT NULL AND yes_no IS NOT NULL
GROUP BY ALL
