-- Each posting's work mode, from its title by the rules of its source.
SELECT posting_id, source_rank,
    CASE
        WHEN source_rank NOT IN (0, 1, 2) THEN NULL
        WHEN contains(lower(title), 'remote') THEN 'remote'
        WHEN source_rank = 0 THEN if(regexp_matches(lower(title), 'on-site|office'), 'on-site', 'hybrid')
        WHEN contains(lower(title), 'hybrid') OR (source_rank = 2 AND contains(lower(title), 'mix')) THEN 'hybrid'
        ELSE 'on-site'
    END AS workmode
FROM distinct_postings
