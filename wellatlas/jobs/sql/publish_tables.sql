SELECT target_table, offered AS input_rows, offered - passed AS filtered_rows,
       passed - written AS rejected_rows, written AS written_rows
FROM (SELECT 'dados_transformados', (SELECT count(*) FROM survey_responses), count(*),
             count(*) FILTER (remarks IS NULL OR length(remarks) <= 1000)
      FROM {{complete_respondents}}
      UNION ALL
      SELECT 'profissionais_it_regionais', count(*), count(*), count(*) FROM {{industry_segments}}
      UNION ALL
      SELECT 'dados_unificados_por_regiao', count(*), count(*), count(*) FROM {{regional_scorecard}}
      UNION ALL
      SELECT 'indicadores_api_por_pais_ano', count(*),
             count(*) FILTER (list_count([*COLUMNS('^avg_')]) = 3),
             (SELECT count(*) FROM {{load_workforce}})
      FROM {{workforce_by_country_year}}
      UNION ALL
      SELECT 'legislacao_mh3_por_pais_ano', count(*), count(*),
             count(*) FILTER (length(country) <= 3 AND year BETWEEN 1900 AND 2100)
      FROM {{legislation_by_country_year}}
      UNION ALL
      SELECT 'life_expectancy_at_60', count(*), count(*), count(*) - count(reject_reason)
      FROM {{load_life_expectancy}}) counts(target_table, offered, passed, written)
