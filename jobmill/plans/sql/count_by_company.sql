-- The number of jobs stored under every target's tax id.
SELECT cif, count(url) AS stored_jobs
FROM targets LEFT JOIN jobs USING (cif)
GROUP BY cif
