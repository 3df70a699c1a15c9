-- The entries of the link lists that name an address.
SELECT file_path, pos, shape,
    CASE 'VARCHAR' WHEN json_type(entry) THEN entry ->> '$' WHEN json_type(entry, '$.url') THEN entry ->> '$.url' END
        AS url
FROM (SELECT *, unnest(entries) AS entry, unnest(range(len(entries)))::INT AS pos FROM url_list_files)
WHERE url <> ''
