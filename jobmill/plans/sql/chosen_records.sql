-- The registry record that each run of a target settles on, or why there is none.
WITH answered AS (
    SELECT * FROM registry_lookups WHERE outcome <> 'failed'
), picks AS (
    SELECT run.cif, run.run_ts,
        CASE
            WHEN json_type(cached.doc, '$.summary.cif') = 'VARCHAR' AND (cached.doc ->> '$.summary.cif') <> ''
                THEN 'cache'
            WHEN own.cif IS NOT NULL THEN 'tax_id'
            WHEN cached.cif IS NOT NULL THEN 'fallback'
            WHEN found.cif IS NOT NULL THEN 'brand'
        END AS way,
        CASE way
            WHEN 'tax_id' THEN own.record WHEN 'brand' THEN found.record ELSE cached.doc -> '$.registry'
        END AS record,
        CASE WHEN best.cif IS NULL THEN 'search_failed' ELSE coalesce(best.error, 'lookup_failed') END AS brand_error
    FROM (SELECT DISTINCT cif, run_ts FROM distinct_captures SEMI JOIN targets USING (cif)) AS run
    LEFT JOIN usable_snapshots AS cached ON cached.cif = run.cif
    LEFT JOIN answered AS own ON own.cif = run.cif AND own.run_ts = run.run_ts AND own.requested_id = run.cif
    LEFT JOIN best_brand_match AS best ON best.cif = run.cif AND best.run_ts = run.run_ts
    LEFT JOIN answered AS found
        ON found.cif = run.cif AND found.run_ts = run.run_ts AND found.requested_id = best.cui::VARCHAR
)
SELECT cif, run_ts, way, record,
    CASE
        WHEN way IS NULL THEN brand_error
        WHEN record IS NULL THEN 'no_data'
        WHEN (json_type(record, '$.name') = 'VARCHAR' AND (record ->> '$.name') <> '') IS NOT TRUE THEN 'no_name'
        WHEN (json_type(record, '$.cui') LIKE '%BIGINT' AND (record ->> '$.cui') <> '0') IS NOT TRUE THEN 'no_cui'
    END AS error
FROM picks
