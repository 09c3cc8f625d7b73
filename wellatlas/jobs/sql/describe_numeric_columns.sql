WITH numbers AS (
    SELECT column_name, list(x ORDER BY x) FILTER (x IS NOT NULL) AS xs, count(x) AS n,
           nullif(avg(x), 'nan') AS mean,
           CASE WHEN bool_and(isfinite(x)) THEN stddev_samp(x) FILTER (isfinite(x)) END AS stddev
    FROM unnest(['age', 'weekly_hours', 'completion_seconds', 'work_life_balance_rating',
                 'social_isolation_rating', 'company_support_for_remote_work']) listed(column_name)
    LEFT JOIN (SELECT column_name, try_cast(value AS DOUBLE) AS x FROM {{survey_cells}})
        USING (column_name)
    GROUP BY column_name
), quartiles AS (
    SELECT *, [CASE WHEN q * (n - 1) % 4 = 0 THEN xs[q * (n - 1) // 4 + 1]
                    ELSE nullif((xs[q * (n - 1) // 4 + 1] * (4 - q * (n - 1) % 4)
                                 + xs[q * (n - 1) // 4 + 2] * (q * (n - 1) % 4)) / 4, 'nan') END
               FOR q IN [1, 2, 3]] AS qs
    FROM numbers
)
SELECT column_name, n, mean, stddev, xs[1] AS min_value, qs[1] AS p25, qs[2] AS p50, qs[3] AS p75,
       xs[-1] AS max_value
FROM quartiles
