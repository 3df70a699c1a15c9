-- The jobs whose page does not say that the advert is closed.
SELECT *
FROM stored_jobs
ANTI JOIN (SELECT url FROM latest_checks WHERE policy = 'content' AND verdict = 'expired') USING (url)
