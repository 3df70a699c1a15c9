-- The first five jobs of every employer, beside its full count.
SELECT cif, row_number() OVER (PARTITION BY cif ORDER BY url)::INT AS rank, url, title,
    CASE WHEN location IS NOT NULL THEN coalesce(array_to_string(location, ', '), '') END AS places,
    workmode, count(*) OVER (PARTITION BY cif) AS num_found
FROM jobs
WHERE cif <> ''
QUALIFY rank <= 5
