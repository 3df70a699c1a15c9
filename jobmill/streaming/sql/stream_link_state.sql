-- Every link's last verdict, how long it has held, and how often the link came back.
WITH histories AS (
    SELECT url, list(verdict ORDER BY probed_at DESC, probe_id DESC) AS verdicts,
        list(probed_at ORDER BY probed_at DESC) AS times
    FROM classify_by_content
    GROUP BY url
), measured AS (
    SELECT *, [v FOR v IN verdicts IF v <> 'error'] AS conclusive,
        coalesce(list_position([v = verdicts[1] FOR v IN verdicts], false) - 1, len(verdicts)) AS streak
    FROM histories
)
SELECT url, verdicts[1] AS verdict, times[1] AS checked_at, times[streak] AS since, streak, len(verdicts) AS checks,
    len([v FOR v, i IN conclusive IF v = 'active' AND conclusive[i + 1] = 'expired']) AS revivals
FROM measured
