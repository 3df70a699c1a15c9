-- The identifying fields of the usable snapshots.
SELECT cif,
    timezone('UTC', TRY_CAST(doc ->> '$.validatedAt' AS TIMESTAMPTZ)) AS validated_at,
    TRY_CAST(doc ->> '$.registry.cui' AS BIGINT) AS cui,
    doc ->> '$.registry.name' AS name,
    CASE doc -> '$.registry.inactive' WHEN 'true' THEN true WHEN 'false' THEN false END AS inactive,
    CASE json_type(doc, '$.summary.cif') WHEN 'VARCHAR' THEN nullif(doc ->> '$.summary.cif', '') END AS summary_cif
FROM usable_snapshots
