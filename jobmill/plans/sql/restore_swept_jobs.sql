-- Every job after two weekly reachability sweeps and a restore.
WITH answers AS (
    SELECT url,
        arg_max(http_status, (probed_at, probe_id)) FILTER (probed_at < TIMESTAMP '2026-01-09 06:00:00') AS at_first,
        arg_max(http_status, (probed_at, probe_id)) FILTER (probed_at < TIMESTAMP '2026-01-16 06:00:00') AS at_second,
        arg_max(http_status, (probed_at, probe_id)) AS at_last
    FROM distinct_probes
    WHERE http_method = 'HEAD'
    GROUP BY url
), fates AS (
    SELECT *, CASE
        WHEN cif <> '' AND at_first NOT BETWEEN 200 AND 299 THEN 1
        WHEN cif <> '' AND at_second NOT BETWEEN 200 AND 299 THEN 2
    END AS sweep
    FROM stored_jobs LEFT JOIN answers USING (url)
)
SELECT * EXCLUDE (at_first, at_second, at_last, sweep),
    CASE WHEN sweep IS NULL THEN 'stayed' WHEN at_last BETWEEN 200 AND 299 THEN 'restored' ELSE 'deleted' END AS state,
    TIMESTAMP '2026-01-02 06:00:00' + INTERVAL 7 DAY * sweep AS extracted_at,
    CASE sweep
        WHEN 1 THEN count(*) OVER employer
        WHEN 2 THEN count(*) FILTER (sweep IS DISTINCT FROM 1) OVER employer
    END AS job_count
FROM fates
WINDOW employer AS (PARTITION BY cif)
