-- uses: cve_priorities, cve_mart
-- Per vendor: CVEs, catalogued ones, act/attend decisions, best rank and top score.
SELECT regexp_replace(lower(trim(m.vendor)), '\s+', '_', 'g') AS vendor, count(*) AS cves, count(*) FILTER (WHERE p.in_kev) AS in_kev,
       count(*) FILTER (WHERE p.ssvc_decision = 'act') AS act,
       count(*) FILTER (WHERE p.ssvc_decision = 'attend') AS attend,
       min(p.priority_rank) AS best_rank, max(p.epss) AS max_epss
FROM cve_priorities p JOIN cve_mart m USING (cve_id)
GROUP BY 1
