-- The distinct addresses in each employer's latest listing.
SELECT cif, url, first(title ORDER BY page_no, pos) AS title
FROM (SELECT * FROM flatten_result_pages QUALIFY run_ts = max(run_ts) OVER (PARTITION BY cif))
WHERE url <> ''
GROUP BY cif, url
