SELECT region, codigo, count(DISTINCT country) AS countries, avg(reading) AS pooled_mean,
       sum(reading / own_rows) / countries AS balanced_mean,
       max(own_rows) / count(*) AS largest_country_share
FROM (SELECT *, count(*) OVER (PARTITION BY codigo, country) AS own_rows
      FROM {{usable_readings}}
      WHERE reading IS NOT NULL)
GROUP BY region, codigo
