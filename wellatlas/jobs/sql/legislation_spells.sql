SELECT country, (row_number() OVER (PARTITION BY country ORDER BY min(year)))::INT AS spell_no,
       status, min(year) AS first_year, max(year) AS last_year, count(*) AS reported_years
FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY year)
                - row_number() OVER (PARTITION BY country, status ORDER BY year) AS island
      FROM {{legislation_by_country_year}} yearly(country, year, status))
GROUP BY country, status, island
