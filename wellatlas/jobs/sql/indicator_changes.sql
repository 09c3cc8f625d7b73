SELECT codigo, country, year, mean_value, lag(year) OVER series AS previous_year,
       lag(mean_value) OVER series AS previous_value,
       (mean_value - previous_value) / (year::BIGINT - previous_year) AS change_per_year
FROM {{yearly_capacity_means}}
WINDOW series AS (PARTITION BY codigo, country ORDER BY year)
