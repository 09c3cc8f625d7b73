SELECT *
FROM (SELECT region,
             round_even(round(100 * avg(COLUMNS('(.*_norm|mental_wellness_index)')), 6), 0) / 100
                 AS "\1"
      FROM {{scored_submissions}}
      WHERE region IS NOT NULL
      GROUP BY region)
LEFT JOIN {{workforce_by_region}} USING (region)
