SELECT industry, coalesce(region, 'Desconhecida') AS region,
       if(mental_health_condition = 'None', 'Nenhuma', mental_health_condition)
           AS mental_health_condition,
       count(*) AS row_count,
       round_even(100 * sum(company_support_for_remote_work)
                  / count(company_support_for_remote_work), 0) / 100 AS avg_company_support,
       round_even(100 * sum(work_life_balance_rating)
                  / count(work_life_balance_rating), 0) / 100 AS avg_work_life_balance,
       round_even(100 * sum(social_isolation_rating)
                  / count(social_isolation_rating), 0) / 100 AS avg_social_isolation
FROM survey_responses
WHERE industry IS NOT NULL AND mental_health_condition IS NOT NULL
GROUP BY 1, 2, 3
