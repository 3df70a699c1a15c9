-- The winning posting per run and address, with the duplicates that it displaced.
SELECT cif, run_ts, url,
    first(posting_id ORDER BY source_rank, posting_id) AS posting_id,
    min(source_rank) AS source_rank,
    first(title ORDER BY source_rank, posting_id) AS title,
    count(*) - count(DISTINCT source_rank) AS dropped_within,
    count(DISTINCT source_rank) - 1 AS dropped_across
FROM distinct_postings
GROUP BY cif, run_ts, url
