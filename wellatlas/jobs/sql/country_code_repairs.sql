SELECT country, row_count, alpha3 AS suggested_country, continent_name AS suggested_region,
       CASE WHEN alpha3 IS NOT NULL
            THEN if(country LIKE '%-%', 'district', 'spelling') END AS repair
FROM {{resolve_country_regions}}
LEFT JOIN (FROM country_codes JOIN country_continents USING (alpha2))
    ON lower(alpha3)
       = lower(regexp_extract(country, '^[\s\v\x85\pZ]*([^-]*?)[\s\v\x85\pZ]*(-|$)', 1))
WHERE region IS NULL
