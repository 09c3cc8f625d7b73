SELECT page_id, codigo, count(*) AS attempts, max(fetched_at) AS last_fetched_at,
       last(status ORDER BY fetched_at, response_id) AS last_status
FROM {{response_outcomes}}
GROUP BY page_id, codigo
HAVING count(records) = 0
