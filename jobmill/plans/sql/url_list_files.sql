-- The shape and the entries of every link list; rejected files have neither.
SELECT file_path,
    CASE 'ARRAY'
        WHEN json_type(doc) THEN 'array'
        WHEN json_type(doc, '$.jobs') THEN 'jobs'
        WHEN json_type(doc, '$.urls') THEN 'urls'
    END AS shape,
    if(shape = 'array', doc, json_extract(doc, shape)) -> '$[*]' AS entries
FROM (SELECT *, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS doc FROM job_files)
WHERE kind = 'url_list'
