-- The status verdict of every job that the portal last listed.
SELECT cif, url, published_jobs.title, http_status, coalesce(checks.verdict, 'unprobed') AS verdict,
    checks.verdict IS NOT DISTINCT FROM 'expired' AND url IN (SELECT url FROM jobs) AS deleted
FROM published_jobs LEFT JOIN (SELECT * FROM latest_checks WHERE policy = 'status') AS checks USING (url)
