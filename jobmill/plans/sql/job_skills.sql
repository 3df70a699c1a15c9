-- Every job's distinct non-empty tags in lower case.
SELECT DISTINCT url, lower(unnest([tag FOR tag IN tags IF tag <> ''])) AS skill
FROM jobs
