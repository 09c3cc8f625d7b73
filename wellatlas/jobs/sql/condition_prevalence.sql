SELECT category AS mental_health_condition, row_count,
       round_even(1000 * row_count / sum(row_count) OVER (), 0) / 10 AS percentage,
       (row_number() OVER (ORDER BY row_count DESC, category))::INT AS rank_no
FROM {{recoded_categories}}
WHERE column_name = 'mental_health_condition' AND category IS NOT NULL
