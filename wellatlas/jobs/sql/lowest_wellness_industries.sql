SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY mean_index, row_count DESC, industry))::INT
           AS rank_no,
       industry, row_count, mean_index
FROM (SELECT region, industry, count(mental_wellness_index) AS row_count,
             round_even(round(1e4 * avg(mental_wellness_index), 6), 0) / 1e4 AS mean_index
      FROM {{scored_submissions}}
      WHERE region IS NOT NULL AND industry IS NOT NULL
      GROUP BY ALL)
WHERE row_count >= 10
QUALIFY rank_no <= 5
