WITH counted AS (
    SELECT respondent_id, epoch_us(submitted_at) AS micros, mental_wellness_index AS score,
           if(mental_health_condition = 'None', 'Nenhuma', mental_health_condition) AS answer
    FROM {{scored_submissions}}
    WHERE submitted_at IS NOT NULL AND mental_health_condition IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY respondent_id, submitted_at
        ORDER BY received_at DESC, work_life_balance_rating DESC, social_isolation_rating DESC,
                 company_support_for_remote_work DESC, answer) = 1
), steps AS (
    SELECT respondent_id, lag(answer) OVER own AS from_condition, answer AS to_condition,
           (micros - lag(micros) OVER own) / 864e8 AS days, score - lag(score) OVER own AS change
    FROM counted
    WINDOW own AS (PARTITION BY respondent_id ORDER BY micros)
)
SELECT from_condition, to_condition, count(*) AS transitions,
       count(DISTINCT respondent_id) AS respondents,
       count(*) / sum(count(*)) OVER (PARTITION BY from_condition) AS share, avg(days) AS mean_days,
       round_even(round(1e4 * avg(change), 6), 0) / 1e4 + 0 AS mean_index_change
FROM steps
WHERE from_condition IS NOT NULL
GROUP BY from_condition, to_condition
