-- Every job's status before and after scraped jobs with a live page have been promoted.
WITH judged AS (
    SELECT url, status, vdate, probed_at,
        coalesce(status, '') IN ('scraped', '') AND verdict = 'active' AND http_status BETWEEN 200 AND 299 AS promoted,
        job.title <> '' AND company <> '' AND workmode <> '' AND len(location) > 0 AND len(tags) > 0 AS complete
    FROM stored_jobs AS job LEFT JOIN (SELECT * FROM latest_checks WHERE policy = 'content') USING (url)
)
SELECT url, status AS old_status,
    if(promoted, if(complete, 'verified', 'tested'), status) AS status,
    if(promoted, if(complete, probed_at, NULL), vdate) AS vdate
FROM judged
