-- The first salary range in each posting's description.
WITH found AS (
    SELECT posting_id, regexp_extract(
        lower(description), '(\d{3,4})[{blanks}]*-[{blanks}]*(\d{3,4})[{blanks}]*(ron|eur|lei)', ['low', 'high', 'unit']
    ) AS pay
    FROM distinct_postings
)
SELECT posting_id, nullif(pay.low, '') || '-' || pay.high || ' ' || upper(pay.unit) AS salary
FROM found
