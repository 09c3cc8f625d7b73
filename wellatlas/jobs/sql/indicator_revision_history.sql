WITH sightings AS (
    SELECT codigo, country, year, sex, dim2, dim3, fetched_at,
           last(value ORDER BY response_id, record_position) AS value
    FROM {{response_records}}
    GROUP BY ALL
), changes AS (
    FROM sightings
    WINDOW seen AS (PARTITION BY codigo, country, year, sex, dim2, dim3 ORDER BY fetched_at)
    QUALIFY row_number() OVER seen = 1 OR value IS DISTINCT FROM lag(value) OVER seen
)
SELECT codigo, country, year, sex, dim2, dim3,
       (row_number() OVER versions)::INT AS version_no, value,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY codigo, country, year, sex, dim2, dim3 ORDER BY fetched_at)
