-- The rows of the three country-year targets after a load.
SELECT 'indicadores_api_por_pais_ano' AS target_table, * FROM {{load_workforce}}
UNION ALL BY NAME
SELECT 'legislacao_mh3_por_pais_ano' AS target_table, * FROM {{legislation_by_country_year}}
WHERE length(country) <= 3 AND year BETWEEN 1900 AND 2100
UNION ALL BY NAME
SELECT 'life_expectancy_at_60' AS target_table, * EXCLUDE (reject_reason)
FROM {{load_life_expectancy}}
WHERE reject_reason IS NULL
