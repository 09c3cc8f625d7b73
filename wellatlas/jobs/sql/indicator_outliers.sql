SELECT codigo, country, year, dim3, finite AS reported_number,
       quantile_cont(finite, 0.25) OVER series AS q1, quantile_cont(finite, 0.75) OVER series AS q3
FROM {{indicator_readings}}
WHERE codigo IN ('MH_6', 'MH_7', 'MH_9', 'MH_16', 'MH_19') AND country IS NOT NULL
WINDOW series AS (PARTITION BY codigo, country)
QUALIFY finite < q1 - 3 * (q3 - q1) - 1e-6 OR finite > q3 + 3 * (q3 - q1) + 1e-6
