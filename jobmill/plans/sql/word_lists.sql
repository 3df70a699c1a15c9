-- One row with each list's distinct lower-case terms in order.
SELECT
    coalesce(list(term ORDER BY entry_id) FILTER (list_name = 'skills_long'), []) AS skills_long,
    coalesce(list(term ORDER BY entry_id) FILTER (list_name = 'skills_short'), []) AS skills_short,
    coalesce(list(term ORDER BY entry_id) FILTER (list_name = 'cities'), []) AS cities
FROM (SELECT list_name, lower(term) AS term, min(entry_id) AS entry_id FROM vocabulary WHERE term <> '' GROUP BY ALL)
