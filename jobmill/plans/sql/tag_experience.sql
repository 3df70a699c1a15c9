-- The years of experience that each posting asks for.
WITH demands AS (
    SELECT posting_id, lower(coalesce(description, '')) AS wording, coalesce(
        nullif(regexp_extract_all(wording, '(\d+)-\d+[{blanks}]*ani', 1), []),
        regexp_extract_all(wording, 'minimum[{blanks}]*(\d+)[{blanks}]*years', 1)
    ) AS numbers
    FROM distinct_postings
)
SELECT posting_id, [n || '-ani' FOR n, i IN numbers IF list_position(numbers, n) = i] AS experience
FROM demands
