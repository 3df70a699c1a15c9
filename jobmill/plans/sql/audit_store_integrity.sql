-- One row per stored record and broken rule.
WITH links AS (SELECT 'https?://[^{blanks}/][^{blanks}]*' AS link)
SELECT 'companies' AS table_name, id AS record_key, unnest(list_distinct([
    CASE WHEN NOT regexp_full_match(id, '\d{6,9}') THEN 'id' END,
    CASE WHEN coalesce(company, '') = '' THEN 'company_missing' END,
    CASE WHEN company <> upper(company) THEN 'company_case' END,
    CASE WHEN status NOT IN ('activ', 'suspendat', 'inactiv', 'radiat') THEN 'status' END,
    CASE WHEN list_bool_or([NOT regexp_full_match(url, link) OR url LIKE '%/' FOR url IN website]) THEN 'website' END,
    CASE WHEN list_bool_or([NOT regexp_full_match(url, link) OR url LIKE '%/' FOR url IN career]) THEN 'career' END,
    CASE WHEN NOT regexp_full_match(scraper_file, link) THEN 'scraper_file' END,
    CASE WHEN last_scraped <> coalesce(strftime(try_cast(last_scraped AS DATE), '%Y-%m-%d'), '?')
        OR length(last_scraped) <> 10 THEN 'last_scraped' END
])) AS rule
FROM companies, links
UNION ALL
SELECT 'jobs', url, if(id IS NULL, 'unknown_company', 'company_name')
FROM jobs LEFT JOIN companies ON cif = id
WHERE cif <> '' AND (id IS NULL OR upper(nullif(jobs.company, '')) <> upper(nullif(companies.company, '')))
UNION ALL
SELECT 'targets', cif, 'not_stored' FROM targets ANTI JOIN companies ON cif = id
