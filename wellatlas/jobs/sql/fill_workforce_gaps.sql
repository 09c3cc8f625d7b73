WITH reported AS (
    SELECT codigo, country, year, mean, lead(year::BIGINT) OVER series - year AS distance,
           lead(mean) OVER series AS next_mean
    FROM {{yearly_capacity_means}}
    WHERE codigo IN ('MH_6', 'MH_7', 'MH_9')
    WINDOW series AS (PARTITION BY codigo, country ORDER BY year)
)
SELECT codigo, country, year, mean AS staffing, false AS interpolated FROM reported
UNION ALL
SELECT codigo, country, year + step::INT, mean + (next_mean - mean) * step / distance, true
FROM reported JOIN range(1, 6) steps(step) ON step < distance AND distance <= 6
