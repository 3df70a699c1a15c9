-- The snapshots that the registry's latest complete answer contradicts.
WITH fresh AS (
    SELECT * FROM parse_registry_records
    WHERE requested_id = cif AND name <> '' AND cui <> 0
    QUALIFY row_number() OVER (PARTITION BY cif ORDER BY run_ts DESC) = 1
)
SELECT cif, run_ts AS checked_at,
    cached.cui <> fresh.cui AS id_changed,
    upper(cached.name) <> upper(fresh.name) AS name_changed,
    cached.inactive IS NOT TRUE AS was_active,
    fresh.inactive IS NOT TRUE AS is_active
FROM read_company_snapshots AS cached JOIN fresh USING (cif)
WHERE id_changed OR name_changed OR was_active <> is_active
