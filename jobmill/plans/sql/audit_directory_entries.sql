-- Each run's directory lookup with the audit of the entry that it found.
SELECT cif, run_ts, outcome,
    CASE json_type(entry, '$.company') WHEN 'VARCHAR' THEN entry ->> '$.company' END AS company,
    errors = [] AS valid, errors, extra_fields
FROM directory_entries LEFT JOIN company_audits ON document = entry::VARCHAR
