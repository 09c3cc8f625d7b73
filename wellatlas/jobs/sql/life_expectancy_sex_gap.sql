SELECT country, year,
       round_even(round(1e4 * avg(leading_number) FILTER (sex = 'F'), 6), 0) / 1e4 AS female,
       round_even(round(1e4 * avg(leading_number) FILTER (sex = 'M'), 6), 0) / 1e4 AS male,
       female - male AS gap
FROM {{indicator_readings}}
WHERE codigo = 'WHOSIS_000015' AND country IS NOT NULL AND year IS NOT NULL AND sex IN ('F', 'M')
  AND leading_number IS NOT NULL
GROUP BY country, year
