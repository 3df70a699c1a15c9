-- The verdict and the title of every fetched page.
SELECT probe_id, url, probed_at, http_status,
    CASE
        WHEN http_status = 0 THEN 'error'
        WHEN regexp_matches(lower(body), '(position|job|this vacancy) is no longer available'
            || '|no longer accepting applications|this position has been filled|job expired') THEN 'expired'
        ELSE 'active'
    END AS verdict,
    CASE
        WHEN http_status <> 0 THEN trim(nullif(regexp_extract(body, '(?i)<title>([^<]+)</title>', 1), ''), '{blanks}')
    END AS title,
    CASE WHEN http_status = 0 THEN error END AS error
FROM distinct_probes
WHERE http_method = 'GET'
