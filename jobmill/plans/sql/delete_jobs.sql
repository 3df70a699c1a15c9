-- The jobs that no delete request names.
SELECT *
FROM stored_jobs
ANTI JOIN (SELECT url FROM job_updates WHERE op = 'delete_url' AND url <> '') USING (url)
ANTI JOIN (SELECT cif FROM job_updates WHERE op = 'delete_cif' AND cif <> '') USING (cif)
