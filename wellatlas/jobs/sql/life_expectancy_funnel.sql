WITH passed AS (
    SELECT CASE WHEN codigo <> 'WHOSIS_000015' THEN 0 WHEN leading_number IS NULL THEN 1
                WHEN country IS NULL OR year IS NULL THEN 2 ELSE 3 END AS steps
    FROM {{indicator_readings}}
)
SELECT step_no, step_name,
       (SELECT count(*) FROM passed WHERE steps >= step_no) AS rows_left,
       (SELECT count(*) FROM passed WHERE steps = step_no - 1) AS rows_dropped
FROM (VALUES (1, 'code'), (2, 'number'), (3, 'keys')) listed(step_no, step_name)
