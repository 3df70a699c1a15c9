-- Every handed-in posting once.
SELECT DISTINCT * REPLACE (timezone('UTC', run_ts) AS run_ts)
FROM raw_postings
