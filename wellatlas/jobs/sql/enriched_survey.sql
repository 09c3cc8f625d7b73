SELECT * REPLACE (
    if(isnan(weekly_hours), NULL, weekly_hours) AS weekly_hours,
    if(isnan(completion_seconds), NULL, completion_seconds) AS completion_seconds,
    if(mental_health_condition = 'None', 'Nenhuma', mental_health_condition)
        AS mental_health_condition,
    if(physical_activity = 'None', 'Não faz', physical_activity) AS physical_activity)
FROM {{scored_submissions}}
LEFT JOIN {{regional_indicator_means}} USING (region)
