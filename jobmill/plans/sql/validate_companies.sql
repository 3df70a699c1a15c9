-- The audit of every submitted company document.
SELECT DISTINCT submission_id,
    coalesce(errors = [], false) AS valid,
    coalesce(errors, ['not_object']) AS errors,
    coalesce(extra_fields, []) AS extra_fields
FROM company_docs LEFT JOIN company_audits ON document = doc
