SELECT country, year,
       nullif(avg(number) FILTER (codigo = 'MH_6'), 'nan') AS avg_mh_6_psychiatristsinmh,
       nullif(avg(number) FILTER (codigo = 'MH_7'), 'nan') AS avg_mh_7_nursesinmh,
       nullif(avg(number) FILTER (codigo = 'MH_9'), 'nan') AS avg_mh_9_psychologistsinmh
FROM {{indicator_readings}}
WHERE codigo IN ('MH_6', 'MH_7', 'MH_9') AND country IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
