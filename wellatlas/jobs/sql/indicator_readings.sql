-- Every indicator row with its region and each reading of its value.
SELECT i.*, continent_name AS region,
       CASE WHEN regexp_full_match(
           value, '(?i)[\s\v]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)[\s\v]*')
           THEN try_cast(regexp_replace(value, '[\s\v]', '', 'g') AS DOUBLE) END AS number,
       CASE WHEN isfinite(number) THEN number END AS finite,
       try_cast(regexp_extract(value, '^[\s\v\x85\pZ]*(\d+\.?\d*)', 1) AS DOUBLE) AS leading_number,
       CASE lower(regexp_replace(value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
           WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS yes_no
FROM indicator_rows i
LEFT JOIN country_codes ON country = alpha3
LEFT JOIN country_continents USING (alpha2)
