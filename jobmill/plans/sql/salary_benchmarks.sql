-- Offered pay per skill and currency.
WITH offers AS (
    SELECT url, if(ends_with(salary, 'EUR'), 'EUR', 'RON') AS currency,
        TRY_CAST(regexp_extract(salary, '\d+') AS BIGINT) AS low,
        TRY_CAST(regexp_extract(salary, '-(\d+)', 1) AS BIGINT) AS high
    FROM jobs
    WHERE regexp_full_match(salary, '\d{1,9}-\d{1,9} (RON|LEI|EUR)')
)
SELECT skill, currency, count(*) AS job_count, min(low) AS lowest, max(high) AS highest,
    avg((low + high) / 2) AS mean_pay, median((low + high) / 2) AS median_pay
FROM offers JOIN job_skills USING (url)
WHERE low <= high
GROUP BY skill, currency
