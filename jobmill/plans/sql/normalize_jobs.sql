-- Employer names, locations and work modes in the portal's form.
SELECT url, upper(company) AS company,
    coalesce(nullif([
        if(lower(place) = 'romania', 'România', place) FOR place IN location
        IF list_contains(['romania', 'românia'] || cities, trim(lower(place), '{blanks}'))
    ], []), ['România']) AS location,
    CASE
        WHEN contains(lower(workmode), 'remote') THEN 'remote'
        WHEN regexp_matches(lower(workmode), 'office|site') THEN 'on-site'
        WHEN workmode <> '' THEN 'hybrid'
    END AS workmode
FROM (SELECT *, (SELECT cities FROM word_lists) AS cities FROM jobs)
