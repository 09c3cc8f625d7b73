WITH answers AS (
    SELECT region, work_life_balance_rating::DOUBLE AS b, 5 - social_isolation_rating::DOUBLE AS i,
           company_support_for_remote_work::DOUBLE AS s
    FROM survey_responses
    WHERE b + i + s IS NOT NULL
), grouped AS (
    FROM answers WHERE region IS NOT NULL
    UNION ALL SELECT NULL, b, i, s FROM answers
    UNION ALL SELECT NULL, NULL, NULL, NULL
), items AS (
    SELECT region, 'balance' AS item, b AS x, i AS y, s AS z FROM grouped
    UNION ALL SELECT region, 'isolation', i, b, s FROM grouped
    UNION ALL SELECT region, 'support', s, b, i FROM grouped
), figures AS (
    SELECT region, item, count(x) AS n,
           1.5 * (1 - (var_pop(x) + var_pop(y) + var_pop(z)) / nullif(var_pop(x + y + z), 0)) AS alpha,
           2 * (1 - (var_pop(y) + var_pop(z)) / nullif(var_pop(y + z), 0)) AS alpha_without_item,
           nullif(corr(x, y + z), 'NaN') AS item_rest_corr
    FROM items
    GROUP BY region, item
)
SELECT region, item, n, round_even(round(1e4 * COLUMNS('alpha|corr'), 6), 0) / 1e4 + 0 FROM figures
