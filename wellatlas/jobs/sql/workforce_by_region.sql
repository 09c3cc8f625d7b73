SELECT region,
       round_even(round(100 * mh_9_avg, 6), 0) / 100 AS avg_psychologists_per_100k,
       round_even(round(100 * mh_6_avg, 6), 0) / 100 AS avg_psychiatrists_per_100k,
       round_even(round(100 * mh_7_avg, 6), 0) / 100 AS avg_nurses_per_100k
FROM {{regional_indicator_means}}
WHERE region IN (SELECT region FROM {{indicator_readings}} WHERE codigo IN ('MH_6', 'MH_7', 'MH_9'))
