-- The status page's figures for every company.
SELECT id, company, brand, status,
    (SELECT count(*) FROM jobs WHERE jobs.company = c.company) AS total_jobs,
    (SELECT count(*) FROM jobs WHERE jobs.company = c.company AND jobs.status = 'verified') AS verified_jobs,
    (SELECT count(*) FROM jobs WHERE cif = id) AS jobs_by_cif,
    CASE WHEN location IS NOT NULL THEN coalesce(array_to_string(location, ', '), '') END AS cities,
    website[1] AS website, career[1] AS career, last_scraped
FROM companies AS c
