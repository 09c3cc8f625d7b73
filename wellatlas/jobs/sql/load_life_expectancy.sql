SELECT *, CASE WHEN length(country) > 3 THEN 'country_too_long'
               WHEN year NOT BETWEEN 1900 AND 2100 THEN 'year_out_of_range' END AS reject_reason
FROM {{life_expectancy_at_60}}
