-- The jobs that are one page once tracking parameters are ignored.
WITH addresses AS (
    SELECT url, scraped_at, regexp_extract(url, '^[^?#]*') AS page, [
        piece FOR piece IN string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&')
        IF piece <> '' AND NOT regexp_matches(piece, '^(utm_|(ref|refId|trackingId)(=|$))')
    ] AS kept
    FROM jobs
)
SELECT url, if(kept = [], page, page || '?' || array_to_string(kept, '&')) AS canonical_url,
    count(*) OVER (PARTITION BY canonical_url) AS copies,
    row_number() OVER (PARTITION BY canonical_url ORDER BY scraped_at DESC NULLS LAST, url) = 1 AS keep
FROM addresses
QUALIFY copies > 1
