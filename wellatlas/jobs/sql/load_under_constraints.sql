WITH offered AS (
    SELECT record_no, respondent_id, if(region IN {{missing_markers}}, NULL, region) AS region,
           work_life_balance_rating, social_isolation_rating, company_support_for_remote_work
    FROM {{export_rows}}
), checked AS (
    SELECT *, CASE WHEN respondent_id IS NULL THEN 'not_null'
                   WHEN work_life_balance_rating NOT BETWEEN 1 AND 5
                     OR social_isolation_rating NOT BETWEEN 1 AND 5
                     OR company_support_for_remote_work NOT BETWEEN 1 AND 5 THEN 'check'
                   WHEN region IS NOT NULL
                    AND region NOT IN (SELECT continent_name FROM country_continents)
                       THEN 'foreign_key' END AS reason
    FROM offered
)
SELECT * EXCLUDE (reason),
       coalesce(reason, if(record_no = min(record_no) OVER (PARTITION BY respondent_id, reason),
                           'loaded', 'duplicate_key')) AS outcome
FROM checked
