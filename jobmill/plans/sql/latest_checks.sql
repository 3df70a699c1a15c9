-- The last check of every address under each policy.
SELECT *
FROM (
    SELECT *, 'content' AS policy FROM classify_by_content
    UNION ALL BY NAME SELECT *, 'reachability' AS policy FROM classify_by_reachability
    UNION ALL BY NAME SELECT *, 'status' AS policy FROM classify_by_status
)
QUALIFY row_number() OVER (PARTITION BY policy, url ORDER BY probed_at DESC, probe_id DESC) = 1
