-- Every HEAD probe as active, expired or an error.
SELECT probe_id, url, probed_at, http_status,
    CASE WHEN http_status = 200 THEN 'active' WHEN http_status IN (0, 404) THEN 'expired' ELSE 'error' END AS verdict,
    CASE WHEN http_status = 0 THEN error END AS error
FROM distinct_probes
WHERE http_method = 'HEAD'
