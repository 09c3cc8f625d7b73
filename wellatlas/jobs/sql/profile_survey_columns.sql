SELECT name AS column_name, cid + 1 AS column_no,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(split_part(type, ' ', 1)) END AS data_type,
       count(cells.column_name) AS row_count,
       row_count - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN type IN ('BIGINT', 'INTEGER', 'DOUBLE')
            THEN count(*) FILTER (isinf(try_cast(value AS DOUBLE))) END AS infinite_count,
       CASE WHEN type IN ('BIGINT', 'INTEGER', 'DOUBLE')
            THEN count(*) FILTER (try_cast(value AS DOUBLE) < 0) END AS negative_count
FROM pragma_table_info('survey_responses')
LEFT JOIN {{survey_cells}} cells ON cells.column_name = name
GROUP BY name, cid, type
