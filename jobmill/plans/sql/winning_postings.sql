-- One posting per run and address, by source priority.
SELECT *
FROM distinct_postings
QUALIFY row_number() OVER (PARTITION BY cif, run_ts, url ORDER BY source_rank, posting_id) = 1
