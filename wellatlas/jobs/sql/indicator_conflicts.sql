SELECT codigo, country, year, sex, dim2, dim3, count(*) AS row_count,
       count(DISTINCT value) AS distinct_values, min(value) AS min_text, max(value) AS max_text
FROM indicator_rows
GROUP BY ALL
HAVING distinct_values > 1
