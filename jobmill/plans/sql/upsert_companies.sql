-- The company table after the latest valid submission per id has replaced its row.
WITH accepted AS (
    SELECT CASE WHEN json_valid(doc) THEN doc::JSON END AS doc, sent_at, submission_id
    FROM company_docs JOIN validate_companies USING (submission_id)
    WHERE valid
), incoming AS (
    SELECT doc ->> 'id' AS id, doc ->> 'company' AS company, doc ->> 'brand' AS brand,
        doc ->> 'group' AS group_name, doc ->> 'status' AS status,
        [(e ->> '$') FOR e IN (doc -> 'location')::JSON[] IF json_type(e) = 'VARCHAR'] AS location,
        [(e ->> '$') FOR e IN (doc -> 'website')::JSON[] IF json_type(e) = 'VARCHAR'] AS website,
        [(e ->> '$') FOR e IN (doc -> 'career')::JSON[] IF json_type(e) = 'VARCHAR'] AS career,
        doc ->> 'lastScraped' AS last_scraped, doc ->> 'scraperFile' AS scraper_file
    FROM accepted
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, submission_id DESC) = 1
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM companies ANTI JOIN incoming USING (id)
