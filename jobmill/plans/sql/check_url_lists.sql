-- Every link list's verdict counts.
SELECT file_path, files.shape IS NOT NULL AS readable, count(url) AS total,
    count(*) FILTER (verdict = 'active') AS active,
    count(*) FILTER (verdict = 'expired') AS expired,
    count(*) FILTER (verdict = 'error') AS errors,
    count(url) FILTER (verdict IS NULL) AS unprobed
FROM url_list_files AS files
LEFT JOIN read_url_lists USING (file_path)
LEFT JOIN (SELECT url, verdict FROM latest_checks WHERE policy = 'content') USING (url)
GROUP BY ALL
