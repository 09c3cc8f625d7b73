SELECT * REPLACE (
           if(mental_health_condition = 'None', 'Nenhuma', mental_health_condition)
               AS mental_health_condition,
           if(physical_activity = 'None', 'Não faz', physical_activity) AS physical_activity),
       work_life_balance_rating / 5 AS work_life_balance_norm,
       social_isolation_rating / 5 AS social_isolation_norm,
       company_support_for_remote_work / 5 AS company_support_norm
FROM {{export_rows}}
