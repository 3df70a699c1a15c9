-- The cached snapshots that are valid JSON and identify a company.
SELECT cif, saved_at, doc
FROM (SELECT *, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS doc FROM snapshot_files)
WHERE json_type(doc, '$.registry.cui') LIKE '%BIGINT' AND (doc ->> '$.registry.cui') <> '0'
    AND json_type(doc, '$.registry.name') = 'VARCHAR' AND (doc ->> '$.registry.name') <> ''
