-- Each run's last directory lookup.
SELECT cif, run_ts,
    CASE
        WHEN NOT ok OR json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'failed'
        WHEN json_type(doc, '$.companies[0]') = 'OBJECT' THEN 'found'
        ELSE 'none'
    END AS outcome,
    CASE outcome WHEN 'found' THEN doc -> '$.companies[0]' END AS entry
FROM distinct_captures
WHERE kind = 'directory'
QUALIFY row_number() OVER (PARTITION BY cif, run_ts ORDER BY capture_id DESC) = 1
