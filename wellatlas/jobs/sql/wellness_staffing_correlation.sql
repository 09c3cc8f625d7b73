SELECT codigo, count(x) AS n, count(DISTINCT region) AS regions,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr
FROM unnest(['MH_6', 'MH_7', 'MH_9', 'MH_16', 'MH_19']) codes(codigo)
LEFT JOIN (SELECT codigo, region, x, mental_wellness_index AS y
           FROM {{scored_submissions}}
           JOIN (SELECT region, codigo, avg(finite) AS x FROM {{indicator_readings}} GROUP BY ALL)
               USING (region)
           WHERE x IS NOT NULL AND y IS NOT NULL) USING (codigo)
GROUP BY codigo
