-- Each employer's verdict counts under the content policy.
SELECT * EXCLUDE (policy, disputed)
FROM compare_liveness_policies
WHERE policy = 'content'
