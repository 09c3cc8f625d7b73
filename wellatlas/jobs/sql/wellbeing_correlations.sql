WITH measures AS (
    FROM (VALUES (1, 'work_life_balance_norm'), (2, 'social_isolation_norm'),
                 (3, 'company_support_norm')) listed(place, name)
), norms AS (
    SELECT [work_life_balance_norm, social_isolation_norm, company_support_norm] AS v
    FROM {{scored_submissions}}
)
SELECT a.name AS col_a, b.name AS col_b,
       (SELECT round_even(round(100 * nullif(corr(v[a.place], v[b.place]), 'nan'), 6), 0) / 100
        FROM norms) AS corr
FROM measures a, measures b
