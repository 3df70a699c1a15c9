-- The discarded place spellings, each with the city that it probably means.
WITH mentions AS (
    SELECT posting_id, cif, trim(lower(unnest(location)), '{blanks}') AS place FROM distinct_postings
), listed AS (
    SELECT *, trim(split_part(strip_accents(lower(term)), ',', 1), '{blanks}') AS folded
    FROM vocabulary
    WHERE list_name = 'cities'
)
SELECT place, count(DISTINCT posting_id) AS postings, count(DISTINCT cif) AS employers, (
    SELECT arg_min(term, entry_id) FROM listed WHERE folded = trim(split_part(strip_accents(place), ',', 1), '{blanks}')
) AS suggestion
FROM mentions
WHERE place NOT IN ('', 'romania', 'românia') AND place NOT IN (SELECT lower(term) FROM listed)
GROUP BY place
