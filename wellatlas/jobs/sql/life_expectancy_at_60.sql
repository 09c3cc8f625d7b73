SELECT country, year, leading_number AS life_expectancy_at_60,
       coalesce(region, 'Desconhecida') AS region
FROM {{indicator_readings}}
WHERE codigo = 'WHOSIS_000015' AND country IS NOT NULL AND year IS NOT NULL
  AND leading_number IS NOT NULL
