-- Every employer's runs in order, with their neighbours.
SELECT *,
    row_number() OVER in_order AS run_number,
    lag(run_ts) OVER in_order AS previous_run_ts,
    lead(run_ts) OVER in_order AS next_run_ts
FROM (SELECT DISTINCT cif, run_ts FROM distinct_postings)
WINDOW in_order AS (PARTITION BY cif ORDER BY run_ts)
