-- The first two names shadow the stored tables, so that the load below sees the raw inputs.
WITH survey_responses AS MATERIALIZED (SELECT * EXCLUDE (record_no) FROM {{export_rows}}),
     indicator_rows AS MATERIALIZED {{extract_indicators}}
SELECT output_name, input_rows AS file_rows, written_rows AS loaded_rows, rejected_rows
FROM {{publish_tables}}
JOIN (VALUES ('enriched_survey', 'dados_transformados'),
             ('industry_segments', 'profissionais_it_regionais'),
             ('regional_scorecard', 'dados_unificados_por_regiao'),
             ('workforce_by_country_year', 'indicadores_api_por_pais_ano'),
             ('legislation_by_country_year', 'legislacao_mh3_por_pais_ano'),
             ('life_expectancy_at_60', 'life_expectancy_at_60')) listed(output_name, target_table)
    USING (target_table)
UNION ALL
SELECT 'clean_survey', count(*), NULL, NULL FROM survey_responses
UNION ALL
SELECT 'extract_indicators', count(*), NULL, NULL FROM indicator_rows
