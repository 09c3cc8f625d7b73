SELECT country, sex, count(*) AS points, max(year) AS last_year,
       regr_intercept(y, year) + regr_slope(y, year) * last_year AS fitted_last,
       regr_intercept(y, year) + regr_slope(y, year) * (last_year + 5) AS forecast
FROM (SELECT country, sex, year, avg(leading_number) AS y
      FROM {{indicator_readings}}
      WHERE codigo = 'WHOSIS_000015' AND country IS NOT NULL AND sex IS NOT NULL
        AND year BETWEEN 1900 AND 2100 AND leading_number IS NOT NULL
      GROUP BY ALL)
GROUP BY country, sex
HAVING points >= 3
