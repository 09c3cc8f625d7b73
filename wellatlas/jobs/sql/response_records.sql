-- Every record that carries a value, with the response that brought it.
SELECT response_id, fetched_at, page_id, record_position::INT AS record_position, codigo,
       record ->> 'SpatialDim' AS country,
       CASE WHEN try_cast(record ->> 'TimeDim' AS DOUBLE) % 1 = 0
            THEN try_cast(record ->> 'TimeDim' AS INT) END AS year,
       record ->> 'Dim1' AS sex, record ->> 'Dim2' AS dim2, record ->> 'Dim3' AS dim3,
       record ->> 'ValueType' AS value_type, record ->> 'DataSourceDim' AS source,
       record ->> 'Value' AS value
FROM (SELECT response_id, fetched_at, page_id, codigo, unnest(records) AS record,
             generate_subscripts(records, 1) AS record_position
      FROM {{response_outcomes}})
WHERE coalesce(record ->> 'Value', record ->> 'FactValueNumeric') IS NOT NULL
