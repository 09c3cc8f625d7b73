SELECT country, max(year) AS latest_year, arg_max(mh_3_legislation_status, year) AS current_status,
       min(year) FILTER (mh_3_legislation_status = 1) AS first_yes_year
FROM {{legislation_by_country_year}}
GROUP BY country
