-- The mean finite number per capacity indicator, country and year, exact and to four places.
SELECT codigo, country, region, year, avg(finite) AS mean,
       round_even(round(1e4 * avg(finite), 6), 0) / 1e4 AS mean_value
FROM {{indicator_readings}}
WHERE codigo IN ('MH_6', 'MH_7', 'MH_9', 'MH_16', 'MH_19')
  AND country IS NOT NULL AND year IS NOT NULL AND finite IS NOT NULL
GROUP BY ALL
