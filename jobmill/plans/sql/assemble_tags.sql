-- Each posting's first twenty distinct skills, experience tags and flags.
WITH found AS (
    SELECT posting_id, skills || experience || [
        flag FOR flag IN ['bachelor', 'master', 'internship', 'part-time', 'remote', 'hybrid']
        IF contains(replace(lower(description), 'part time', 'part-time'), flag)
    ] AS candidates
    FROM distinct_postings JOIN tag_skills USING (posting_id) JOIN tag_experience USING (posting_id)
)
SELECT posting_id, [tag FOR tag, i IN candidates IF list_position(candidates, tag) = i][:20] AS tags
FROM found
