-- The first fifteen terms of the short vocabulary in each posting that has a description.
SELECT posting_id, [
    term FOR term IN skills_short
    IF description <> '' AND (contains(lower(title), term) OR contains(lower(description), term))
][:15] AS tags
FROM (SELECT *, (SELECT skills_short FROM word_lists) AS skills_short FROM distinct_postings)
