-- The jobs whose company is not known to be out of business.
SELECT *
FROM stored_jobs
ANTI JOIN (SELECT id AS cif FROM companies WHERE status IN ('suspendat', 'inactiv', 'radiat')) USING (cif)
