-- The legal identity and activity of every run's employer.
SELECT cif, run_ts,
    CASE WHEN error IS NULL THEN way END AS resolved_by,
    CASE WHEN error IS NULL THEN record ->> '$.cui' END AS resolved_cif,
    CASE WHEN error IS NULL THEN upper(record ->> '$.name') END AS company,
    CASE WHEN error IS NULL THEN (record -> '$.inactive') IS DISTINCT FROM 'true' END AS active,
    error
FROM chosen_records
