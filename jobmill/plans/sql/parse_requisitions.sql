-- One row per requisition in the targets' successful searches.
WITH responses AS (
    SELECT capture_id, cif, run_ts, api_base, doc, doc -> '$.requisitionList[*]' AS entries
    FROM distinct_captures JOIN targets USING (cif)
    WHERE kind = 'ats_search' AND ok
)
SELECT capture_id, pos, cif, run_ts,
    CASE WHEN json_type(entry, '$.jobId') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN entry ->> '$.jobId' END AS job_id,
    CASE json_type(entry, '$.contestNo') WHEN 'VARCHAR' THEN entry ->> '$.contestNo' END AS uid,
    CASE json_type(entry, '$.column[0]') WHEN 'VARCHAR' THEN entry ->> '$.column[0]' END AS title,
    CASE json_type(entry, '$.column[1]') WHEN 'VARCHAR' THEN entry ->> '$.column[1]' END AS location_text,
    CASE json_type(entry, '$.column[2]') WHEN 'VARCHAR' THEN entry ->> '$.column[2]' END AS posted_date,
    api_base || '/careersection/external/jobdetail.ftl?job=' || coalesce(job_id, 'undefined') AS url,
    CASE
        WHEN json_type(doc, '$.pagingData.totalCount') LIKE '%BIGINT' THEN (doc ->> '$.pagingData.totalCount')::BIGINT
        ELSE 0
    END AS declared_total
FROM (SELECT *, unnest(entries) AS entry, unnest(range(len(entries)))::INT AS pos FROM responses)
