-- The first two names shadow the stored tables, so that the reports below see the raw inputs.
WITH survey_responses AS MATERIALIZED (SELECT * EXCLUDE (record_no) FROM {{export_rows}}),
     indicator_rows AS MATERIALIZED {{extract_indicators}}
SELECT 'describe_text_columns' AS report, column_name AS key_1, NULL::VARCHAR AS key_2,
       NULL::VARCHAR AS key_3, 'top_value' AS measure, NULL::DOUBLE AS number_value,
       top_value AS text_value
FROM {{describe_text_columns}}
UNION ALL
SELECT 'describe_numeric_columns', column_name, NULL, NULL, measure, figure::DOUBLE, NULL
FROM {{describe_numeric_columns}}
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (column_name))))
UNION ALL
SELECT 'describe_text_columns', column_name, NULL, NULL, measure, figure::DOUBLE, NULL
FROM {{describe_text_columns}}
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (column_name, top_value))))
UNION ALL
SELECT 'condition_prevalence', mental_health_condition, NULL, NULL, measure, figure::DOUBLE, NULL
FROM {{condition_prevalence}}
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (mental_health_condition))))
UNION ALL
SELECT 'support_by_region', region, NULL, NULL, measure, figure::DOUBLE, NULL
FROM {{support_by_region}}
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (region))))
UNION ALL
SELECT 'wellbeing_correlations', col_a, col_b, NULL, measure, figure::DOUBLE, NULL
FROM {{wellbeing_correlations}}
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (col_a, col_b))))
UNION ALL
SELECT 'wellness_index_summary', NULL, NULL, NULL, measure, figure::DOUBLE, NULL
FROM {{wellness_index_summary}}
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'wellness_by_region', region, NULL, NULL, measure, figure::DOUBLE, NULL
FROM {{wellness_by_region}}
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (region))))
UNION ALL
SELECT 'indicators_by_region_sex', region, sex, codigo, measure, figure::DOUBLE, NULL
FROM {{indicators_by_region_sex}}
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (region, sex, codigo))))
UNION ALL
SELECT 'indicator_yearly_trend', year::VARCHAR, codigo, NULL, measure, figure::DOUBLE, NULL
FROM {{indicator_yearly_trend}}
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (year, codigo))))
