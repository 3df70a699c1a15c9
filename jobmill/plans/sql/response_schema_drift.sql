-- How often each top-level field of the JSON interfaces had each type.
WITH responses AS (
    SELECT *, count(*) OVER (PARTITION BY kind) AS total
    FROM distinct_captures
    WHERE kind IN ('ats_search', 'registry_record', 'registry_search', 'directory', 'job_search')
        AND ok AND json_type(doc) = 'OBJECT'
)
SELECT kind, field,
    CASE
        WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN found = 'VARCHAR' THEN 'string'
        ELSE lower(found)
    END AS json_type,
    count(*) AS responses, count(*) / max(total) AS share, min(run_ts) AS first_run, max(run_ts) AS last_run
FROM (SELECT *, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS found FROM responses)
GROUP BY ALL
