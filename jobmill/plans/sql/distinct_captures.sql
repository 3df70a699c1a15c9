-- Every capture once, with its body as a document if it is valid JSON.
SELECT * REPLACE (timezone('UTC', run_ts) AS run_ts),
    http_status BETWEEN 200 AND 299 AS ok,
    CASE WHEN json_valid(body) THEN body::JSON END AS doc
FROM (SELECT DISTINCT * FROM captures)
