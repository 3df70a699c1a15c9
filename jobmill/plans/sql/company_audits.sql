-- The broken rules and the extra fields of every JSON object that was submitted or found in the directory.
WITH texts AS (
    SELECT doc AS document FROM company_docs UNION SELECT entry::VARCHAR FROM directory_entries
), objects AS (
    SELECT document, CASE WHEN json_valid(document) THEN document::JSON END AS doc,
        ['id', 'company', 'brand', 'group', 'status', 'lastScraped', 'scraperFile'] AS strings,
        ['location', 'website', 'career'] AS arrays
    FROM texts
)
SELECT document,
    list_sort(
        ['required:' || f FOR f IN ['id', 'company'] IF coalesce(json_extract_string(doc, f), '') = '']
        || ['type:' || f FOR f IN strings IF json_type(doc, f) NOT IN ('VARCHAR', 'NULL')]
        || ['type:' || f FOR f IN arrays IF json_type(doc, f) NOT IN ('ARRAY', 'NULL')]
        || if((doc ->> 'status') NOT IN ('activ', 'suspendat', 'inactiv', 'radiat'), ['enum:status'], [])
    ) AS errors,
    list_sort(list_distinct([f FOR f IN json_keys(doc) IF NOT list_contains(strings || arrays, f)])) AS extra_fields
FROM objects
WHERE json_type(doc) = 'OBJECT'
