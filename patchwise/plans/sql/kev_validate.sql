-- Every problem of every catalog version: the first failing rule per entry, and 'empty'.
WITH entries AS (
    SELECT *
    FROM kev_entries
    WHERE cve_id IS NOT NULL OR vendor_project IS NOT NULL OR product IS NOT NULL OR vulnerability_name IS NOT NULL
       OR date_added IS NOT NULL OR short_description IS NOT NULL OR required_action IS NOT NULL
       OR due_date IS NOT NULL OR known_ransomware_use IS NOT NULL OR notes IS NOT NULL OR cwes IS NOT NULL
),
marked AS (
    SELECT *,
           CASE
               WHEN coalesce(regexp_replace(cve_id, '^\s+|\s+$', '', 'g'), '') = ''
                 OR coalesce(regexp_replace(vendor_project, '^\s+|\s+$', '', 'g'), '') = ''
                 OR coalesce(regexp_replace(product, '^\s+|\s+$', '', 'g'), '') = ''
                 OR coalesce(regexp_replace(vulnerability_name, '^\s+|\s+$', '', 'g'), '') = ''
                 OR coalesce(regexp_replace(date_added, '^\s+|\s+$', '', 'g'), '') = '' THEN 'missing field'
               WHEN NOT regexp_full_match(cve_id, 'CVE-\d{4}-\d{4,}') THEN 'bad id'
           END AS early,
           regexp_full_match(date_added, '\d{4}-\d{2}-\d{2}') AND try_strptime(date_added, '%Y-%m-%d') IS NOT NULL AS good_date
    FROM entries
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY catalog_version, cve_id ORDER BY good_date, date_added) AS n
    FROM marked WHERE early IS NULL
)
SELECT catalog_version, cve_id, early AS problem FROM marked WHERE early IS NOT NULL
UNION ALL
SELECT catalog_version, cve_id, CASE WHEN n > 1 THEN 'repeated id' ELSE 'bad date' END
FROM ranked WHERE n > 1 OR NOT good_date
UNION ALL
SELECT catalog_version, NULL, 'empty'
FROM kev_entries GROUP BY catalog_version
HAVING catalog_version NOT IN (SELECT catalog_version FROM entries)
