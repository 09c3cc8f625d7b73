SELECT codigo, count(response_id) AS responses,
       count(response_id) FILTER (status IS DISTINCT FROM 200) AS failed,
       count(r.records) AS usable,
       responses - failed - usable AS unreadable,
       coalesce(sum(len([x FOR x IN r.records IF json_type(x) = 'OBJECT'])), 0)::BIGINT AS records,
       (SELECT count(*) FROM {{response_records}} k WHERE k.codigo = codes.codigo) AS kept_records
FROM unnest(['WHOSIS_000015', 'MH_1', 'MH_3', 'MH_6', 'MH_7', 'MH_9', 'MH_16', 'MH_19'])
    AS codes(codigo)
LEFT JOIN {{response_outcomes}} r USING (codigo)
GROUP BY codigo
