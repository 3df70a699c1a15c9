-- Every link check once.
SELECT DISTINCT * REPLACE (timezone('UTC', probed_at) AS probed_at)
FROM probes
