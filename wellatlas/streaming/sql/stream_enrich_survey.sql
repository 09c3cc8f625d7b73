SELECT respondent_id, submitted_at, region,
       if(mental_health_condition = 'None', 'Nenhuma', mental_health_condition)
           AS mental_health_condition,
       mental_wellness_index, round_even(round(100 * COLUMNS('^avg_'), 6), 0) / 100
FROM {{scored_submissions}}
LEFT JOIN (SELECT region,
                  avg(finite) FILTER (codigo = 'MH_9') AS avg_psychologists_per_100k,
                  avg(finite) FILTER (codigo = 'MH_6') AS avg_psychiatrists_per_100k,
                  avg(finite) FILTER (codigo = 'MH_7') AS avg_nurses_per_100k
           FROM {{indicator_readings}}
           GROUP BY region) USING (region)
