-- The company that each run's last brand search points to.
WITH searches AS (
    SELECT capture_id, cif, run_ts, upper(brand) AS brand, ok AND json_type(doc) = 'OBJECT' AS readable
    FROM distinct_captures JOIN targets USING (cif)
    WHERE kind = 'registry_search'
    QUALIFY row_number() OVER (PARTITION BY cif, run_ts ORDER BY capture_id DESC) = 1
), choices AS (
    SELECT cif, run_ts, cui, name,
        status_label IS NOT DISTINCT FROM 'Funcțiune' AS operating,
        (starts_with(upper(name), brand || ' ') OR contains(upper(name), ' ' || brand || ' ')) IS TRUE AS matches,
        CASE
            WHEN readable IS NOT TRUE THEN 'search_failed'
            WHEN pos IS NULL THEN 'no_candidates'
            WHEN NOT operating OR coalesce(cui, 0) = 0 THEN 'no_active'
        END AS error
    FROM searches LEFT JOIN parse_registry_search USING (capture_id, cif, run_ts)
    QUALIFY row_number() OVER (PARTITION BY cif, run_ts ORDER BY operating DESC, matches DESC, pos) = 1
)
SELECT cif, run_ts,
    CASE WHEN error IS NULL THEN cui END AS cui,
    CASE WHEN error IS NULL THEN name END AS name,
    CASE WHEN error IS NULL THEN matches END AS name_matches,
    error
FROM choices
