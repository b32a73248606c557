-- uses: nvd_weaknesses
-- Sorted distinct specific weakness ids per CVE.
SELECT cve_id, list_sort(list_distinct(list(cwe))) AS cwes
FROM nvd_weaknesses
WHERE is_specific
GROUP BY cve_id
