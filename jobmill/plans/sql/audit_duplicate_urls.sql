-- Whether each published listing has every address once, and as many as it declares.
SELECT *, duplicates = 0 AND distinct_urls IS NOT DISTINCT FROM num_found AS consistent
FROM (
    SELECT cif, run_ts, count(*) AS listed,
        count(*) FILTER (coalesce(url, '') = '') AS without_url,
        count(DISTINCT nullif(url, '')) AS distinct_urls,
        listed - without_url - distinct_urls AS duplicates,
        first(num_found ORDER BY page_no) AS num_found
    FROM flatten_result_pages
    GROUP BY cif, run_ts
)
