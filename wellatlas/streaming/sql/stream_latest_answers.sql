SELECT respondent_id, submitted_at, received_at, work_life_balance_rating, social_isolation_rating,
       company_support_for_remote_work, count(*) OVER (PARTITION BY respondent_id) AS rows_seen
FROM survey_responses
QUALIFY row_number() OVER (
    PARTITION BY respondent_id
    ORDER BY submitted_at DESC, received_at DESC, work_life_balance_rating DESC,
             social_isolation_rating DESC, company_support_for_remote_work DESC) = 1
