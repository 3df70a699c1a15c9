-- The unique postings of active employers by source and work mode.
SELECT coalesce(nullif(source, ''), 'unknown') AS source,
    CASE
        WHEN coalesce(workmode, '') = '' THEN 'unknown'
        WHEN contains(lower(workmode), 'remote') THEN 'remote'
        WHEN regexp_matches(lower(workmode), 'office|site') THEN 'on-site'
        ELSE 'hybrid'
    END AS workmode,
    count(*) AS postings, count(DISTINCT cif) AS employers
FROM winning_postings
WHERE cif IN (SELECT id FROM companies WHERE status = 'activ')
GROUP BY ALL
