-- uses: _kev_verdicts
-- Entries of the latest accepted catalog version, typed.
WITH latest AS (
    SELECT catalog_version, loaded_at FROM _kev_verdicts WHERE accepted ORDER BY seq DESC LIMIT 1
)
SELECT k.cve_id, k.vendor_project, k.product, k.vulnerability_name,
       CAST(try_strptime(k.date_added, '%Y-%m-%d') AS DATE) AS date_added,
       k.short_description, k.required_action,
       CASE WHEN regexp_full_match(k.due_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(k.due_date, '%Y-%m-%d') AS DATE) END AS due_date,
       k.known_ransomware_use, k.notes, coalesce(k.cwes, []) AS cwes, k.catalog_version, l.loaded_at
FROM kev_entries k JOIN latest l USING (catalog_version)
WHERE k.cve_id IS NOT NULL OR k.vendor_project IS NOT NULL OR k.product IS NOT NULL
