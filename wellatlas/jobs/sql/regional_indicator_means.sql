SELECT region,
       nullif(avg(number) FILTER (codigo = 'MH_1'), 'nan') AS mh_1_avg,
       nullif(avg(number) FILTER (codigo = 'MH_16'), 'nan') AS mh_16_avg,
       nullif(avg(number) FILTER (codigo = 'MH_19'), 'nan') AS mh_19_avg,
       nullif(avg(number) FILTER (codigo = 'MH_3'), 'nan') AS mh_3_avg,
       nullif(avg(number) FILTER (codigo = 'MH_6'), 'nan') AS mh_6_avg,
       nullif(avg(number) FILTER (codigo = 'MH_7'), 'nan') AS mh_7_avg,
       nullif(avg(number) FILTER (codigo = 'MH_9'), 'nan') AS mh_9_avg,
       nullif(avg(number) FILTER (codigo = 'WHOSIS_000015'), 'nan')
           AS life_expectancy_at_age_60_years
FROM {{indicator_readings}}
WHERE region IS NOT NULL
GROUP BY region
