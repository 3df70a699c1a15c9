-- The company table with a fresh row for every resolved employer.
WITH incoming AS (
    SELECT resolved_cif AS id, company, brand, NULL::VARCHAR AS group_name, if(active, 'activ', 'inactiv') AS status,
        CASE WHEN default_location <> '' THEN [default_location] END AS location,
        CASE WHEN website <> '' THEN [website] END AS website,
        CASE WHEN career_url <> '' THEN [career_url] END AS career,
        strftime(run_ts, '%Y-%m-%d') AS last_scraped, scraper_file
    FROM resolve_companies JOIN targets USING (cif)
    WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY resolved_cif ORDER BY run_ts DESC, cif) = 1
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM companies ANTI JOIN incoming USING (id)
