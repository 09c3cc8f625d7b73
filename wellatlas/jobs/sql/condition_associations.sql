WITH answers AS (
    SELECT factor, level, mental_health_condition AS outcome
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM survey_responses
          WHERE mental_health_condition IS NOT NULL)
    UNPIVOT (level FOR factor IN (region, industry, work_location, physical_activity,
        work_life_balance_rating, social_isolation_rating, company_support_for_remote_work))
), statistics AS (
    SELECT factor, n, count(DISTINCT level) - 1 AS r, count(DISTINCT outcome) - 1 AS c,
           sum((coalesce(seen, 0) - across * down / n) ** 2 / (across * down / n)) AS chi
    FROM (SELECT factor, count(*) AS n FROM answers GROUP BY ALL)
    JOIN (SELECT factor, level, count(*) AS across FROM answers GROUP BY ALL) USING (factor)
    JOIN (SELECT factor, outcome, count(*) AS down FROM answers GROUP BY ALL) USING (factor)
    LEFT JOIN (SELECT *, count(*) AS seen FROM answers GROUP BY ALL) USING (factor, level, outcome)
    GROUP BY factor, n
)
SELECT factor, coalesce(n, 0) AS n, nullif(r * c, 0) AS degrees_of_freedom,
       CASE WHEN r * c > 0 THEN chi END AS chi_square,
       CASE WHEN r * c > 0 THEN sqrt(chi / (n * least(r, c))) END AS cramers_v
FROM unnest(['region', 'industry', 'work_location', 'physical_activity', 'work_life_balance_rating',
             'social_isolation_rating', 'company_support_for_remote_work']) listed(factor)
LEFT JOIN statistics USING (factor)
