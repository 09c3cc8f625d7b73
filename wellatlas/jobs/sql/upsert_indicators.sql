WITH winners AS (
    SELECT codigo, country, year, sex, dim2, dim3, value_type, source, value,
           to_json([codigo, country, year::VARCHAR, sex, dim2, dim3]) AS observation
    FROM {{response_records}}
    QUALIFY row_number() OVER (
        PARTITION BY observation
        ORDER BY fetched_at DESC, response_id DESC, record_position DESC) = 1
), stored AS (
    SELECT *, to_json([codigo, country, year::VARCHAR, sex, dim2, dim3]) AS observation
    FROM indicator_rows
)
SELECT * EXCLUDE (observation),
       if(observation IN (SELECT observation FROM stored), 'updated', 'inserted') AS outcome
FROM winners
UNION ALL
SELECT * EXCLUDE (observation), 'kept' FROM stored ANTI JOIN winners USING (observation)
