-- Checks and failures per host and hour.
SELECT lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, date_trunc('hour', probed_at) AS window_start,
    count(*) AS checks, count(*) FILTER (http_status IN (0, 403, 429) OR http_status >= 500) AS failures,
    checks >= 5 AND 2 * failures >= checks AS outage
FROM distinct_probes
GROUP BY host, window_start
