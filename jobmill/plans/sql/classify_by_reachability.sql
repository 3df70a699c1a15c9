-- Every HEAD probe as active or expired.
SELECT probe_id, url, probed_at, http_status,
    if(http_status BETWEEN 200 AND 299, 'active', 'expired') AS verdict,
    CASE WHEN http_status = 0 THEN error END AS error
FROM distinct_probes
WHERE http_method = 'HEAD'
