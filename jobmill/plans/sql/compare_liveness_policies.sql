-- Each employer's verdict counts under every policy.
WITH judged AS (
    SELECT cif, policy, verdict, bool_or(verdict = 'active') OVER (PARTITION BY url) AS seen_active
    FROM (SELECT url, cif, unnest(['content', 'reachability', 'status']) AS policy FROM jobs WHERE cif <> '')
    LEFT JOIN latest_checks USING (url, policy)
)
SELECT cif, policy, count(*) AS total,
    count(*) FILTER (verdict = 'active') AS active,
    count(*) FILTER (verdict = 'expired') AS expired,
    count(*) FILTER (verdict = 'error') AS errors,
    count(*) FILTER (verdict IS NULL) AS unprobed,
    count(*) FILTER (verdict = 'expired' AND seen_active) AS disputed
FROM judged
GROUP BY cif, policy
