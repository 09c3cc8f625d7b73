SELECT country, alpha2, continent_name AS region, count(*) AS row_count
FROM indicator_rows
LEFT JOIN country_codes ON country = alpha3
LEFT JOIN country_continents USING (alpha2)
WHERE country IS NOT NULL
GROUP BY ALL
