-- The postings of known employers as jobs.
SELECT posting_id, url, left(trim(coalesce(title, ''), '{blanks}'), 200) AS title, upper(c.company) AS company, cif,
    nullif(p.location, []) AS location, nullif(tags, []) AS tags,
    nullif(workmode, '') AS workmode, nullif(salary, '') AS salary, run_ts AS scraped_at,
    coalesce(nullif(p.status, ''), 'scraped') AS status, coalesce(nullif(source, ''), 'unknown') AS source
FROM distinct_postings AS p JOIN companies AS c ON c.id = p.cif
