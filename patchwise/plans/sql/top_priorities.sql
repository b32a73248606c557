-- uses: cve_priorities, cve_mart
-- The first 20 of the global ranking.
SELECT p.priority_rank, p.cve_id, m.vendor, m.product, p.remediation, p.ssvc_decision, p.priority_reason
FROM cve_priorities p JOIN cve_mart m USING (cve_id)
ORDER BY p.priority_rank
LIMIT 20
