SELECT country, year, round_even(round(1e4 * COLUMNS('^avg_'), 6), 0) / 1e4
FROM {{workforce_by_country_year}}
WHERE COLUMNS('^avg_') IS NOT NULL AND length(country) <= 3 AND year BETWEEN 1900 AND 2100
