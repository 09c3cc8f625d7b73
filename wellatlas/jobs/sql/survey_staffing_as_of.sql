SELECT respondent_id, submitted_at, s.region, indicator_year, psychiatrists
FROM survey_responses s
ASOF LEFT JOIN (SELECT region, year AS indicator_year, avg(finite) AS psychiatrists
                FROM {{indicator_readings}}
                WHERE codigo = 'MH_6' AND finite IS NOT NULL AND year IS NOT NULL
                GROUP BY ALL) yearly
    ON s.region = yearly.region AND year(timezone('UTC', submitted_at)) >= indicator_year
