WITH kinds AS (
    SELECT codigo, value, count(*) OVER (PARTITION BY codigo, value) AS copies,
           CASE WHEN value IS NULL THEN 'null' WHEN finite IS NOT NULL THEN 'finite'
                WHEN number IS NOT NULL THEN 'infinite' WHEN yes_no IS NOT NULL THEN 'yes_no'
                WHEN leading_number IS NOT NULL THEN 'digit_led' ELSE 'other' END AS kind
    FROM {{indicator_readings}}
)
SELECT codigo, count(*) AS row_count,
       count(*) FILTER (kind = 'null') AS null_values,
       count(*) FILTER (kind = 'finite') AS finite_numbers,
       count(*) FILTER (kind = 'infinite') AS infinite_numbers,
       count(*) FILTER (kind = 'yes_no') AS yes_no_values,
       count(*) FILTER (kind = 'digit_led') AS digit_led_texts,
       count(*) FILTER (kind = 'other') AS other_texts,
       first(value ORDER BY copies DESC, value) FILTER (kind = 'other') AS top_other_text
FROM kinds
GROUP BY codigo
