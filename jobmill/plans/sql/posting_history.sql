-- One row per stretch of consecutive runs in which an advert was listed unchanged.
WITH sightings AS (
    SELECT *, run_number - row_number() OVER (PARTITION BY cif, url, title, salary, workmode ORDER BY run_ts) AS stretch
    FROM winning_postings JOIN posting_runs USING (cif, run_ts)
)
SELECT cif, url, row_number() OVER (PARTITION BY cif, url ORDER BY min(run_ts))::INT AS version,
    title, salary, workmode, min(run_ts) AS valid_from, last(next_run_ts ORDER BY run_ts) AS valid_to, count(*) AS runs
FROM sightings
GROUP BY cif, url, title, salary, workmode, stretch
