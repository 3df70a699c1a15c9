-- How many adverts were seen in exactly each combination of sources.
SELECT source_ranks, count(*) AS adverts, count(DISTINCT cif) AS employers, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT cif, array_to_string(list_sort(list(DISTINCT source_rank)), ',') AS source_ranks
    FROM raw_postings
    GROUP BY cif, url
)
GROUP BY source_ranks
