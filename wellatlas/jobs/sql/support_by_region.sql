SELECT region, round_even(100 * sum(company_support_for_remote_work)
                          / count(company_support_for_remote_work), 0) / 100 AS avg_company_support
FROM survey_responses
WHERE region IS NOT NULL
GROUP BY region
