-- The five most demanded skills in every known city.
WITH located AS (
    SELECT *, count(*) OVER (PARTITION BY city) AS city_jobs
    FROM (SELECT DISTINCT url, cif, trim(lower(unnest(location)), '{blanks}') AS city FROM jobs)
    WHERE city IN (SELECT unnest(cities) FROM word_lists)
)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, skill)::INT AS rank, skill,
    count(*) AS job_count, count(DISTINCT nullif(cif, '')) AS employers, count(*) / city_jobs AS share
FROM located JOIN job_skills USING (url)
GROUP BY city, skill, city_jobs
QUALIFY rank <= 5
