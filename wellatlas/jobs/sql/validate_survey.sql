SELECT respondent_id, received_at,
       concat_ws(',',
           if(list_count(ratings) < 3, 'missing_rating', NULL),
           if(list_min(ratings) < 1 OR list_max(ratings) > 5, 'rating_range', NULL),
           if(age < 0 OR weekly_hours < 0 OR completion_seconds < 0, 'negative', NULL),
           if(isinf(weekly_hours) OR isinf(completion_seconds), 'infinite', NULL),
           if(region IN ('Europe', 'North America', 'Asia', 'Africa', 'South America', 'Oceania'),
              NULL, 'unknown_region')) AS reasons
FROM (SELECT *, [work_life_balance_rating, social_isolation_rating,
                 company_support_for_remote_work] AS ratings
      FROM survey_responses)
WHERE reasons <> ''
