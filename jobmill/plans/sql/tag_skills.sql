-- The terms of the long vocabulary in each posting's title or description.
SELECT posting_id,
    [term FOR term IN skills_long IF contains(lower(title), term) OR contains(lower(description), term)] AS skills
FROM (SELECT *, (SELECT skills_long FROM word_lists) AS skills_long FROM distinct_postings)
