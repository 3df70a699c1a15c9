-- The lowest address that each address is linked to through any chain of shared values.
WITH RECURSIVE links AS (
    SELECT DISTINCT cif, url, unnest([
        'uid:' || nullif(uid, ''),
        'job:' || nullif(job_id, ''),
        CASE WHEN length(description) >= 100 THEN 'text:' || description END
    ]) AS link
    FROM raw_postings
), reached AS (
    SELECT cif, url, url AS origin FROM links
    UNION
    SELECT cif, neighbour.url, origin
    FROM reached JOIN links USING (cif, url) JOIN links AS neighbour USING (cif, link)
    WHERE origin < neighbour.url
)
SELECT cif, url, min(origin) AS vacancy_url, count(*) OVER (PARTITION BY cif, vacancy_url) AS urls
FROM reached
GROUP BY cif, url
