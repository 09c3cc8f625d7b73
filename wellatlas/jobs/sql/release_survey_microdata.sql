WITH pass_0 AS (
    SELECT *, (floor(age / 10) * 10)::BIGINT::VARCHAR AS age_band,
           if(count(DISTINCT respondent_id) OVER (
               PARTITION BY industry, floor(age / 10), work_location, region) >= 5, 0, NULL) AS h0
    FROM survey_responses
), pass_1 AS (
    SELECT *, coalesce(h0, if(count(DISTINCT respondent_id) OVER (
        PARTITION BY h0, age_band, work_location, region) >= 5, 1, NULL)) AS h1 FROM pass_0
), pass_2 AS (
    SELECT *, coalesce(h1, if(count(DISTINCT respondent_id) OVER (
        PARTITION BY h1, work_location, region) >= 5, 2, NULL)) AS h2 FROM pass_1
), pass_3 AS (
    SELECT *, coalesce(h2, if(count(DISTINCT respondent_id) OVER (
        PARTITION BY h2, region) >= 5, 3, NULL)) AS h3 FROM pass_2
), pass_4 AS (
    SELECT *, coalesce(h3, if(count(DISTINCT respondent_id) OVER (
        PARTITION BY h3) >= 5, 4, NULL)) AS h FROM pass_3
)
SELECT if(h > 0, '*', industry) AS industry, if(h > 1, '*', age_band) AS age_band,
       if(h > 2, '*', work_location) AS work_location, if(h > 3, '*', region) AS region,
       h AS hidden_traits, mental_health_condition, physical_activity, work_life_balance_rating,
       social_isolation_rating, company_support_for_remote_work
FROM pass_4
WHERE h IS NOT NULL
