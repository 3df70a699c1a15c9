-- The differences between each run and the employer's previous one.
WITH earlier AS (
    SELECT * REPLACE (next_run_ts AS run_ts) FROM (SELECT * FROM winning_postings JOIN posting_runs USING (cif, run_ts))
), compared AS (
    SELECT cif, run_ts, url,
        CASE WHEN earlier.url IS NULL THEN 'added' WHEN later.url IS NULL THEN 'removed' ELSE 'changed' END AS change,
        if(change <> 'changed', [], list_sort(list_distinct([
            CASE WHEN later.location IS DISTINCT FROM earlier.location THEN 'location' END,
            CASE WHEN later.salary IS DISTINCT FROM earlier.salary THEN 'salary' END,
            CASE WHEN later.title IS DISTINCT FROM earlier.title THEN 'title' END,
            CASE WHEN later.workmode IS DISTINCT FROM earlier.workmode THEN 'workmode' END
        ]))) AS fields
    FROM winning_postings AS later FULL JOIN earlier USING (cif, run_ts, url)
)
SELECT cif, run_ts, url, previous_run_ts, change, fields
FROM compared JOIN posting_runs USING (cif, run_ts)
WHERE previous_run_ts IS NOT NULL AND (change <> 'changed' OR fields <> [])
