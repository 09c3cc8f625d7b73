WITH answers AS (
    SELECT column_name, coalesce(value, '') AS value, false AS is_new FROM {{survey_cells}}
    UNION ALL
    (WITH survey_responses AS {{export_rows}}
     SELECT column_name, coalesce(value, ''), true FROM {{survey_cells}})
), shares AS (
    SELECT *, in_old / nullif(sum(in_old) OVER own, 0)
              - in_new / nullif(sum(in_new) OVER own, 0) AS gap
    FROM (SELECT column_name, value, count(*) FILTER (NOT is_new) AS in_old,
                 count(*) FILTER (is_new) AS in_new
          FROM answers
          GROUP BY column_name, value)
    WINDOW own AS (PARTITION BY column_name)
)
SELECT column_name, sum(abs(gap)) / 2 AS distance, count(*) FILTER (in_old = 0) AS unseen_values,
       coalesce(sum(in_new) FILTER (in_old = 0), 0)::BIGINT AS unseen_rows
FROM unnest(['work_location', 'industry', 'region', 'mental_health_condition', 'physical_activity',
             'work_life_balance_rating', 'social_isolation_rating',
             'company_support_for_remote_work']) listed(column_name)
LEFT JOIN shares USING (column_name)
GROUP BY column_name
