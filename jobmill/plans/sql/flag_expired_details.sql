-- Whether the last fetch of each applicant-system advert page shows that it has expired.
SELECT cif, run_ts, url, capture_id AS detail_id,
    http_status = 0 OR regexp_matches(coalesce(body, ''), 'no longer available|404') AS expired,
    coalesce(body, '') <> '' AS has_text
FROM distinct_captures
WHERE kind = 'ats_detail'
QUALIFY row_number() OVER (PARTITION BY cif, run_ts, url ORDER BY capture_id DESC) = 1
