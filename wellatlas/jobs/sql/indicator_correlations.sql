WITH means AS (
    SELECT codigo, country, year, avg(if(codigo = 'WHOSIS_000015', leading_number, finite)) AS mean
    FROM {{indicator_readings}}
    GROUP BY ALL
    HAVING mean IS NOT NULL
), codes AS (
    SELECT unnest(['MH_6', 'MH_7', 'MH_9', 'MH_16', 'MH_19', 'WHOSIS_000015']) AS code
)
SELECT code_a, code_b, count(x) AS country_years,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr
FROM (SELECT a.code AS code_a, b.code AS code_b FROM codes a JOIN codes b ON a.code < b.code)
LEFT JOIN (SELECT a.codigo AS code_a, b.codigo AS code_b, a.mean AS x, b.mean AS y
           FROM means a JOIN means b USING (country, year)) USING (code_a, code_b)
GROUP BY code_a, code_b
