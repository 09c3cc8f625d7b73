SELECT respondent_id, submitted_at, received_at, work_life_balance_rating, social_isolation_rating,
       company_support_for_remote_work, origin
FROM (SELECT *, 'stored' AS origin FROM survey_responses
      UNION ALL BY NAME
      SELECT *, 'export' AS origin FROM {{read_survey_export}} WHERE respondent_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY respondent_id
    ORDER BY submitted_at DESC, received_at DESC, origin, work_life_balance_rating DESC,
             social_isolation_rating DESC, company_support_for_remote_work DESC) = 1
