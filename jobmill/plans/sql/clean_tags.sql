-- Every job's first twenty distinct tags in lower case and without diacritics.
WITH repaired AS (
    SELECT url, tags AS stored, [trim(strip_accents(lower(tag)), '{blanks}') FOR tag IN tags] AS plain,
        nullif([tag FOR tag, i IN plain IF tag <> '' AND list_position(plain, tag) = i][:20], []) AS cleaned
    FROM jobs
)
SELECT url, cleaned AS tags, cleaned IS DISTINCT FROM stored AS changed
FROM repaired
