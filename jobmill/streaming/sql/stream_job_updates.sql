-- The job table after all write requests, in the order in which they were sent.
WITH last_writes AS (
    SELECT *
    FROM (
        SELECT * FROM distinct_updates WHERE op IN ('upsert', 'delete_url') AND url <> ''
        UNION ALL BY NAME
        SELECT *, 'upsert' AS op FROM stored_jobs
    )
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY sent_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT * EXCLUDE (update_id, sent_at, op)
FROM last_writes AS job
WHERE op = 'upsert' AND NOT EXISTS (
    SELECT 1
    FROM job_updates AS purge
    WHERE purge.op = 'delete_cif' AND purge.cif = job.cif AND purge.cif <> ''
        AND (job.sent_at IS NULL OR (purge.sent_at, purge.update_id) > (job.sent_at, job.update_id))
)
