-- What the backups have to give back.
SELECT *, TIMESTAMP '2026-01-15 06:00:00' AS extracted_at, count(*) OVER (PARTITION BY cif) AS job_count
FROM stored_jobs
WHERE cif <> ''
