SELECT * REPLACE (
    if(isfinite(weekly_hours), weekly_hours, NULL) AS weekly_hours,
    if(isfinite(completion_seconds), completion_seconds, NULL) AS completion_seconds,
    if(work_location IN {{missing_markers}}, NULL, work_location) AS work_location,
    if(industry IN {{missing_markers}}, NULL, industry) AS industry,
    if(region IN {{missing_markers}}, NULL, region) AS region,
    if(mental_health_condition IN {{missing_markers}}, NULL, mental_health_condition)
        AS mental_health_condition,
    if(physical_activity IN {{missing_markers}}, NULL, physical_activity) AS physical_activity,
    if(remarks IN {{missing_markers}}, NULL, remarks) AS remarks)
FROM {{complete_respondents}}
WHERE remarks IS NULL OR length(remarks) <= 1000
