SELECT country, year, coalesce(region, 'Desconhecida') AS region,
       avg(finite) FILTER (codigo = 'MH_6') AS psychiatrists,
       avg(finite) FILTER (codigo = 'MH_7') AS nurses,
       avg(finite) FILTER (codigo = 'MH_9') AS psychologists,
       max(yes_no) FILTER (codigo = 'MH_3') AS legislation,
       avg(leading_number) FILTER (codigo = 'WHOSIS_000015') AS life_expectancy
FROM {{indicator_readings}}
WHERE codigo IN ('MH_3', 'MH_6', 'MH_7', 'MH_9', 'WHOSIS_000015')
  AND country IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
