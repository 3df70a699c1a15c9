-- The job table after the latest upsert per address has replaced its row.
WITH incoming AS (
    SELECT * EXCLUDE (update_id, sent_at, op)
    FROM distinct_updates
    WHERE op = 'upsert' AND url <> ''
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC NULLS LAST, cif NULLS LAST, update_id DESC) = 1
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM stored_jobs ANTI JOIN incoming USING (url)
