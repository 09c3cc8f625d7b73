SELECT * EXCLUDE (response_id, fetched_at)
FROM {{response_records}}
WHERE response_id IN (SELECT min(response_id) FROM api_responses WHERE status = 200
                      GROUP BY page_id, codigo, body)
