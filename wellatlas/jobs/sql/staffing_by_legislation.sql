SELECT region, codigo, mh_3_legislation_status AS legislation, count(*) AS country_years,
       avg(mean) AS mean_staffing
FROM {{yearly_capacity_means}}
JOIN {{legislation_by_country_year}} USING (country, year)
WHERE codigo IN ('MH_6', 'MH_7', 'MH_9') AND region IS NOT NULL
GROUP BY ALL
