-- The export as typed rows with verbatim text.
SELECT record_no,
       max(whole) FILTER (column_name = 'respondent_id') AS respondent_id,
       max(instant) FILTER (column_name = 'submitted_at') AS submitted_at,
       max(instant) FILTER (column_name = 'received_at') AS received_at,
       max(try_cast(whole AS INT)) FILTER (column_name = 'age') AS age,
       max(text) FILTER (column_name = 'work_location') AS work_location,
       max(number) FILTER (column_name = 'weekly_hours') AS weekly_hours,
       max(number) FILTER (column_name = 'completion_seconds') AS completion_seconds,
       max(text) FILTER (column_name = 'industry') AS industry,
       max(text) FILTER (column_name = 'region') AS region,
       max(text) FILTER (column_name = 'mental_health_condition') AS mental_health_condition,
       max(text) FILTER (column_name = 'physical_activity') AS physical_activity,
       max(try_cast(whole AS INT)) FILTER (column_name = 'work_life_balance_rating')
           AS work_life_balance_rating,
       max(try_cast(whole AS INT)) FILTER (column_name = 'social_isolation_rating')
           AS social_isolation_rating,
       max(try_cast(whole AS INT)) FILTER (column_name = 'company_support_for_remote_work')
           AS company_support_for_remote_work,
       max(text) FILTER (column_name = 'remarks') AS remarks
FROM {{export_cells}}
GROUP BY record_no
