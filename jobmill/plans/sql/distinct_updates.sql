-- Every write request once.
SELECT DISTINCT * REPLACE (
    timezone('UTC', scraped_at) AS scraped_at,
    timezone('UTC', vdate) AS vdate,
    timezone('UTC', expirationdate) AS expirationdate
)
FROM job_updates
