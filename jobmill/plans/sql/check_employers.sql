-- Every target's status, with the jobs that are at stake.
WITH counted AS (
    SELECT *, (SELECT count(*) FROM jobs WHERE jobs.cif = summary_cif) AS existing_jobs FROM snapshot_companies
)
SELECT cif, validated_at AS run_ts, summary_cif AS resolved_cif, upper(company) AS company,
    CASE active WHEN true THEN 'active' WHEN false THEN 'inactive' ELSE 'unresolved' END AS status,
    existing_jobs, if(NOT active, existing_jobs, 0) AS deleted_jobs, in_directory
FROM targets LEFT JOIN counted USING (cif)
