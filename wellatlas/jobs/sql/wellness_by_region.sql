SELECT region,
       round_even(round(100 * avg(mental_wellness_index), 6), 0) / 100 AS mental_wellness_index
FROM {{scored_submissions}}
WHERE region IS NOT NULL
GROUP BY region
