-- The first posting per run, source and address.
SELECT cif, run_ts, source_rank, url, posting_id, title
FROM distinct_postings
QUALIFY row_number() OVER (PARTITION BY cif, run_ts, source_rank, url ORDER BY posting_id) = 1
