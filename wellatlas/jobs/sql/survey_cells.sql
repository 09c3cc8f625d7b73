-- Every cell of the survey as text, with NaN as null.
SELECT column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR
      FROM (SELECT * REPLACE (if(isnan(weekly_hours), NULL, weekly_hours + 0) AS weekly_hours,
                              if(isnan(completion_seconds), NULL, completion_seconds + 0)
                                  AS completion_seconds)
            FROM survey_responses))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
