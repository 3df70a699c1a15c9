-- Every registry lookup with the identifying fields of its record.
SELECT * EXCLUDE (record),
    CASE WHEN json_type(record, '$.cui') LIKE '%BIGINT' THEN (record ->> '$.cui')::BIGINT END AS cui,
    CASE json_type(record, '$.name') WHEN 'VARCHAR' THEN record ->> '$.name' END AS name,
    CASE json_type(record, '$.inactive') WHEN 'BOOLEAN' THEN (record ->> '$.inactive')::BOOLEAN END AS inactive
FROM registry_lookups
