WITH merged AS MATERIALIZED {{upsert_indicators}}
SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_after
FROM (SELECT *, false AS is_new FROM {{published_country_years}}
      UNION ALL
      (WITH indicator_rows AS (FROM merged) SELECT *, true FROM {{published_country_years}}))
GROUP BY ALL
HAVING rows_before != rows_after
