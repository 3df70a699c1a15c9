-- One row per job on the portal's result pages, up to a run's first empty page.
WITH fetched AS (
    SELECT *, doc -> '$.response.docs[*]' AS entries
    FROM distinct_captures
    WHERE kind = 'job_search' AND ok AND page_no IS NOT NULL AND json_type(doc, '$.response.docs') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY cif, run_ts, page_no ORDER BY capture_id DESC) = 1
), listed AS (
    SELECT * FROM fetched QUALIFY min(len(entries)) OVER (PARTITION BY cif, run_ts ORDER BY page_no) > 0
)
SELECT cif, run_ts, page_no, pos,
    CASE json_type(entry, '$.url') WHEN 'VARCHAR' THEN entry ->> '$.url' END AS url,
    coalesce(
        CASE json_type(entry, '$.job_title') WHEN 'VARCHAR' THEN nullif(entry ->> '$.job_title', '') END,
        CASE json_type(entry, '$.title') WHEN 'VARCHAR' THEN entry ->> '$.title' END
    ) AS title,
    CASE
        WHEN json_type(doc, '$.response.numFound') LIKE '%BIGINT' THEN (doc ->> '$.response.numFound')::BIGINT
    END AS num_found
FROM (SELECT *, unnest(entries) AS entry, unnest(range(len(entries)))::INT AS pos FROM listed)
