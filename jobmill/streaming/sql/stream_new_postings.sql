-- The first posting of every address that the job table does not hold.
SELECT url, posting_id, cif, title, run_ts AS first_seen,
    max(run_ts) OVER (PARTITION BY url) AS last_seen, count(*) OVER (PARTITION BY url) AS sightings
FROM distinct_postings ANTI JOIN jobs USING (url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_ts, source_rank, posting_id) = 1
