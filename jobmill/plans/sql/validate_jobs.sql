-- One row per job and broken rule.
SELECT url, unnest(list_distinct([
    CASE WHEN NOT regexp_full_match(url, 'https?://[^{blanks}/][^{blanks}]*') THEN 'url' END,
    CASE WHEN coalesce(title, '') = '' THEN 'title_missing' END,
    CASE WHEN title <> trim(title, '{blanks}') THEN 'title_untrimmed' END,
    CASE WHEN regexp_matches(title, '<[^>]+>') THEN 'title_html' END,
    CASE WHEN length(title) > 200 THEN 'title_long' END,
    CASE WHEN company <> upper(company) THEN 'company_case' END,
    CASE WHEN NOT regexp_full_match(cif, '\d{6,9}') THEN 'cif' END,
    CASE WHEN len(tags) > 20 THEN 'tags_count' END,
    CASE WHEN list_bool_or([tag <> lower(tag) FOR tag IN tags]) THEN 'tags_case' END,
    CASE WHEN list_bool_or([strip_accents(tag) <> nfc_normalize(tag) FOR tag IN tags]) THEN 'tags_diacritics' END,
    CASE WHEN workmode NOT IN ('remote', 'on-site', 'hybrid') THEN 'workmode' END,
    CASE WHEN status NOT IN ('scraped', 'tested', 'verified', 'published') THEN 'status' END,
    CASE WHEN vdate IS NOT NULL AND status IS DISTINCT FROM 'verified' THEN 'vdate' END,
    CASE WHEN NOT regexp_full_match(salary, '\d+-\d+ [A-Z]{3}') THEN 'salary' END
])) AS rule
FROM jobs
