-- The indicator rows that reach a region, each with the reading that suits its code.
SELECT *,
       CASE WHEN codigo = 'WHOSIS_000015' THEN leading_number
            WHEN codigo IN ('MH_1', 'MH_3') THEN coalesce(yes_no, finite) ELSE finite END AS reading
FROM {{indicator_readings}}
WHERE region IS NOT NULL
