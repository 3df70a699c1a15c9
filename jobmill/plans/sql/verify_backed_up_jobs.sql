-- Whether each link in every employer's newest backup is reachable.
WITH newest AS (
    SELECT doc ->> '$.cif' AS cif, doc -> '$.jobs[*].url' AS entries
    FROM (SELECT *, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS doc FROM job_files)
    WHERE kind = 'backup' AND json_type(doc, '$.cif') = 'VARCHAR' AND cif <> ''
    QUALIFY row_number() OVER (PARTITION BY cif ORDER BY saved_at DESC, file_path DESC) = 1
), links AS (
    SELECT DISTINCT cif, entry ->> '$' AS url
    FROM (SELECT cif, unnest(entries) AS entry FROM newest)
    WHERE json_type(entry) = 'VARCHAR' AND url <> ''
)
SELECT cif, url, http_status, verdict = 'active' AS valid, valid IS FALSE AND url IN (SELECT url FROM jobs) AS deleted
FROM links LEFT JOIN (SELECT * FROM latest_checks WHERE policy = 'reachability') USING (url)
