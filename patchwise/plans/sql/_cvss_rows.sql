-- uses: nvd_cvss, _nvd_store
-- Every score with its provider and family.
SELECT c.*,
       CASE WHEN c.type = 'Primary' THEN 'nvd' WHEN c.source = s.source_identifier THEN 'cna' ELSE 'other' END AS provider,
       CASE WHEN c.version IN ('3.0', '3.1') THEN '3' WHEN c.version = '4.0' THEN '4' WHEN c.version = '2.0' THEN '2' END AS family
FROM nvd_cvss c JOIN _nvd_store s USING (cve_id)
