-- The outcome and the record of every registry lookup.
WITH tries AS (
    SELECT cif, run_ts, doc, string_split(url, '/')[-1] AS requested_id,
        CASE
            WHEN http_status = 0 THEN 'request'
            WHEN NOT ok THEN 'http'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'json'
            WHEN (doc -> '$.success') = 'false' THEN 'refused'
        END AS failure,
        row_number() OVER (PARTITION BY cif, run_ts, requested_id ORDER BY attempt, capture_id)::INT AS attempts,
        CASE WHEN failure IS NULL AND json_type(doc, '$.data') = 'OBJECT' THEN doc -> '$.data' END AS record
    FROM distinct_captures
    WHERE kind = 'registry_record'
)
SELECT cif, run_ts, requested_id,
    CASE WHEN failure IS NOT NULL THEN 'failed' WHEN record IS NULL THEN 'empty' ELSE 'found' END AS outcome,
    attempts, failure, record
FROM tries
WHERE attempts <= 3
QUALIFY attempts = coalesce(
    min(attempts) FILTER (failure IS NULL) OVER (PARTITION BY cif, run_ts, requested_id),
    max(attempts) OVER (PARTITION BY cif, run_ts, requested_id)
)
