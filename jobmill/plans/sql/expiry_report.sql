-- The expired and uncheckable jobs of employers with an expired job.
SELECT url, cif, verdict, checks.title, error, total - unprobed AS total, active, expired, errors
FROM jobs JOIN latest_checks AS checks USING (url) JOIN liveness_summary USING (cif)
WHERE policy = 'content' AND verdict <> 'active' AND expired > 0
