WITH readings AS MATERIALIZED (FROM {{usable_readings}} WHERE year IS NOT NULL)
SELECT region, codigo, year,
       count(DISTINCT country) FILTER (reading IS NOT NULL) AS reporting_countries,
       listed_countries, reporting_countries / listed_countries AS coverage
FROM (SELECT DISTINCT codigo, year FROM readings)
CROSS JOIN (SELECT continent_name AS region, count(*) AS listed_countries
            FROM country_codes JOIN country_continents USING (alpha2)
            GROUP BY ALL)
LEFT JOIN readings USING (region, codigo, year)
GROUP BY region, codigo, year, listed_countries
