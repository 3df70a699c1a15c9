-- Every target's jobs by tax id, by employer name, and verified by name.
WITH by_name AS (
    SELECT targets.cif, url, title, status FROM targets JOIN jobs ON company = upper(nullif(legal_name, ''))
)
SELECT cif AS target_cif, 'cif' AS lookup, url, title, status FROM targets JOIN jobs USING (cif)
UNION ALL
SELECT cif, 'company', url, title, status FROM by_name
UNION ALL
SELECT cif, 'company_verified', url, title, status FROM by_name WHERE status = 'verified'
