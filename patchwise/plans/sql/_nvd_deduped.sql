-- One version per (feed, CVE): latest last_modified, then greatest metrics text (NULLs last);
-- remaining ties prefer rows whose nested fields are present.
SELECT * EXCLUDE (rn)
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY feed, cve_id
               ORDER BY last_modified DESC NULLS LAST, metrics DESC NULLS LAST,
                        weaknesses IS NULL, refs IS NULL, cve_tags IS NULL,
                        list_filter(descriptions, lambda x: x.lang = 'en')[1].value IS NULL,
                        vuln_status ASC NULLS LAST, published DESC NULLS LAST, source_identifier ASC NULLS LAST
           ) AS rn
    FROM nvd_records
)
WHERE rn = 1
