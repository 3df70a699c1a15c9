-- The ordered candidates of every successful brand search.
WITH searches AS (
    SELECT *, doc -> '$.data[*]' AS entries FROM distinct_captures WHERE kind = 'registry_search' AND ok
)
SELECT capture_id, pos, cif, run_ts,
    CASE WHEN json_type(entry, '$.cui') LIKE '%BIGINT' THEN (entry ->> '$.cui')::BIGINT END AS cui,
    CASE json_type(entry, '$.name') WHEN 'VARCHAR' THEN entry ->> '$.name' END AS name,
    CASE json_type(entry, '$.statusLabel') WHEN 'VARCHAR' THEN entry ->> '$.statusLabel' END AS status_label
FROM (SELECT *, unnest(entries) AS entry, unnest(range(len(entries)))::INT AS pos FROM searches)
