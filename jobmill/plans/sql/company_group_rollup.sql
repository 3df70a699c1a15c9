-- Every company's ultimate parent, found by walking up one step at a time.
WITH RECURSIVE parents AS (
    SELECT child.id, min(parent.id) AS parent_id
    FROM companies AS child
    LEFT JOIN companies AS parent
        ON trim(upper(parent.company), '{blanks}') = nullif(trim(upper(child.group_name), '{blanks}'), '')
    GROUP BY child.id
), walks AS (
    SELECT id, [id] AS visited, parent_id FROM parents
    UNION ALL
    SELECT walks.id, list_append(visited, parents.id), parents.parent_id
    FROM walks JOIN parents ON parents.id = walks.parent_id
    WHERE NOT list_contains(visited, parents.id)
), members AS (
    SELECT id,
        if(parent_id IS NULL, visited[-1], list_min(visited[list_position(visited, parent_id):])) AS root_id,
        (list_position(visited, root_id) - 1)::INT AS depth,
        (SELECT count(*) FROM jobs WHERE cif = id) AS own_jobs
    FROM walks
    WHERE parent_id IS NULL OR list_contains(visited, parent_id)
)
SELECT *,
    count(*) OVER (PARTITION BY root_id) AS group_companies,
    sum(own_jobs) OVER (PARTITION BY root_id)::BIGINT AS group_jobs
FROM members
