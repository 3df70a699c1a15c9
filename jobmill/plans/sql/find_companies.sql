-- Every target's matches in the company table, by id and by name prefix.
SELECT cif AS target_cif, 'id' AS lookup, count(id) AS num_found, list_distinct(list(id)) AS ids
FROM targets LEFT JOIN companies ON id = cif
GROUP BY cif
UNION ALL
SELECT cif, 'prefix', count(id), list_sort(list_distinct(list(id)))[:10]
FROM targets
LEFT JOIN (SELECT id, left(company, unnest(range(length(company))) + 1) AS beginning FROM companies)
    ON beginning = upper(brand)
GROUP BY cif
