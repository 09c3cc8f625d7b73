SELECT codigo, country, region, year, mean_value,
       (rank() OVER (PARTITION BY codigo, region ORDER BY mean_value DESC))::INT AS region_rank
FROM (FROM {{yearly_capacity_means}}
      WHERE codigo IN ('MH_6', 'MH_7', 'MH_9') AND region IS NOT NULL
      QUALIFY year = max(year) OVER (PARTITION BY codigo, country))
