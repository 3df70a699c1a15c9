-- Where the store and the portal disagree.
SELECT cif, url,
    CASE
        WHEN portal.url IS NULL THEN 'store_only'
        WHEN job.url IS NULL THEN 'portal_only'
        WHEN job.title IS DISTINCT FROM portal.title THEN 'title_differs'
    END AS finding,
    job.title AS stored_title, portal.title AS published_title
FROM (SELECT * FROM jobs SEMI JOIN flatten_result_pages USING (cif)) AS job
FULL JOIN published_jobs AS portal USING (cif, url)
WHERE finding IS NOT NULL
