-- Every submission with its scaled ratings and its wellness index.
SELECT *,
       work_life_balance_rating / 5 AS work_life_balance_norm,
       social_isolation_rating / 5 AS social_isolation_norm,
       company_support_for_remote_work / 5 AS company_support_norm,
       (work_life_balance_rating::BIGINT + 5 - social_isolation_rating
           + company_support_for_remote_work) / 15 AS mental_wellness_index
FROM survey_responses
