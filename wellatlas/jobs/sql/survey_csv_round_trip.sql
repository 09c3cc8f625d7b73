SELECT * REPLACE (nullif(work_location, '') AS work_location,
                  if(isnan(weekly_hours), NULL, weekly_hours) AS weekly_hours,
                  if(isnan(completion_seconds), NULL, completion_seconds) AS completion_seconds,
                  nullif(industry, '') AS industry,
                  nullif(region, '') AS region,
                  nullif(mental_health_condition, '') AS mental_health_condition,
                  nullif(physical_activity, '') AS physical_activity,
                  nullif(remarks, '') AS remarks)
FROM survey_responses
