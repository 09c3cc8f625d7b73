SELECT codigo, count(*) AS total_rows, count(*) - count(region) AS unmapped_rows,
       count(DISTINCT unmapped) AS unmapped_codes,
       coalesce(array_to_string(list(DISTINCT unmapped ORDER BY unmapped)[1:10], ','), '')
           AS unmapped_examples,
       coalesce(string_agg(DISTINCT region, ',' ORDER BY region), '') AS regions
FROM (SELECT *, if(region IS NULL, country, NULL) AS unmapped FROM {{indicator_readings}})
GROUP BY codigo
