SELECT codigo, country, year, sex, dim2, dim3, value_type, source, value
FROM {{response_records}}
