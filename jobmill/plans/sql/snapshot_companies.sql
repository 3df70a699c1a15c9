-- The summary of each employer's latest resolved run.
SELECT cif, run_ts AS validated_at, brand, record ->> 'name' AS company, record ->> 'cui' AS summary_cif,
    (record -> 'inactive') IS DISTINCT FROM 'true' AS active,
    texts[1] AS inactive_since, texts[2] AS reactivated_since, texts[3] AS address,
    texts[4] AS registration_number, texts[5] AS caen_code,
    (record -> 'vatRegistered') IS NOT DISTINCT FROM 'true' AS vat_registered,
    (record -> 'eFacturaRegistered') IS NOT DISTINCT FROM 'true' AS efactura_registered,
    outcome IS NOT DISTINCT FROM 'found' AS in_directory
FROM (
    SELECT *, [
        CASE json_type(record, f) WHEN 'VARCHAR' THEN nullif(json_extract_string(record, f), '') END
        FOR f IN ['inactiveSince', 'reactivatedSince', 'address', 'registrationNumber', 'caenCode']
    ] AS texts
    FROM chosen_records
    WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY cif ORDER BY run_ts DESC) = 1
)
JOIN targets USING (cif)
LEFT JOIN directory_entries USING (cif, run_ts)
