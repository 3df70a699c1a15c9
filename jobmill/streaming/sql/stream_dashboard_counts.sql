-- Every employer's job counts after all write requests.
WITH employers AS (
    SELECT cif, sum(was_stored)::BIGINT AS stored
    FROM (
        SELECT cif, 1 AS was_stored FROM jobs
        UNION ALL
        SELECT cif, 0 FROM job_updates WHERE op = 'upsert' AND url <> ''
    )
    WHERE cif <> ''
    GROUP BY cif
)
SELECT cif, count(url) AS total_jobs, count(*) FILTER (status = 'verified') AS verified_jobs,
    count(url) - stored AS net_change
FROM employers LEFT JOIN stream_job_updates USING (cif)
GROUP BY cif, stored
