-- uses: cve_priorities, cve_mart
-- The 100 best-ranked CVEs not in the catalog.
SELECT p.priority_rank, p.cve_id, m.vendor, m.product, p.remediation, p.ssvc_decision, p.priority_reason
FROM cve_priorities p JOIN cve_mart m USING (cve_id)
WHERE NOT p.in_kev
ORDER BY p.priority_rank
LIMIT 100
