-- The responses for the eight indicators, each with its array of records if it is usable.
SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN
              if(json_type(body, '$.value') = 'ARRAY', json_extract(body, '$.value[*]'), NULL)
          END AS records
FROM api_responses
WHERE codigo IN ('WHOSIS_000015', 'MH_1', 'MH_3', 'MH_6', 'MH_7', 'MH_9', 'MH_16', 'MH_19')
