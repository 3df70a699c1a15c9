-- Fetch health per run day and kind.
SELECT timezone('UTC', run_ts)::DATE AS run_day, kind,
    count(DISTINCT capture_id) AS landed,
    count(*) - landed AS repeats,
    count(DISTINCT capture_id) FILTER (http_status BETWEEN 200 AND 299) AS usable,
    count(DISTINCT capture_id) FILTER (http_status = 0) AS failed_requests,
    landed - usable - failed_requests AS http_errors,
    count(DISTINCT cif) AS employers,
    employers - count(DISTINCT cif) FILTER (http_status BETWEEN 200 AND 299) AS employers_without_data
FROM captures
GROUP BY run_day, kind
