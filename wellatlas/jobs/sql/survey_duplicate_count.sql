SELECT (SELECT count(*) FROM survey_responses) AS row_count, count(*) AS distinct_rows,
       (SELECT count(*) FROM survey_responses) - count(*) AS duplicate_rows
FROM (SELECT DISTINCT * REPLACE (if(isnan(weekly_hours), NULL, weekly_hours) AS weekly_hours,
                                 if(isnan(completion_seconds), NULL, completion_seconds)
                                     AS completion_seconds)
      FROM survey_responses)
