-- uses: nvd_cves, cvss_headline, cve_products, cve_cwes, cve_ssvc_latest, cve_reference_flags, kev_clean, epss_latest
-- One enriched row per non-rejected CVE.
SELECT c.cve_id, c.published, c.last_modified, c.vuln_status, c.description, c.tags,
       h.cvss_score, h.cvss_severity, h.cvss_version, h.cvss3_vector, h.cvss4_vector, h.cvss2_vector, h.cvss3_sources_disagree,
       CASE WHEN k.cve_id IS NOT NULL THEN k.vendor_project ELSE p.vendor END AS vendor,
       CASE WHEN k.cve_id IS NOT NULL THEN k.product ELSE p.product END AS product,
       CASE WHEN len(w.cwes) > 0 THEN w.cwes ELSE coalesce(k.cwes, []) END AS cwes,
       k.cve_id IS NOT NULL AS in_kev,
       k.date_added AS kev_date_added,
       coalesce(k.kev_ransomware, false) AS kev_ransomware,
       e.epss, e.percentile AS epss_percentile,
       a.exploitation AS ssvc_exploitation, a.automatable AS ssvc_automatable,
       a.technical_impact AS ssvc_technical_impact, a.assessed_at AS ssvc_assessed_at,
       coalesce(r.has_exploit_ref, false) AS has_exploit_ref,
       coalesce(r.has_patch_ref, false) AS has_patch_ref,
       coalesce(r.reference_count, 0) AS reference_count
FROM nvd_cves c
JOIN cvss_headline h USING (cve_id)
LEFT JOIN cve_products p USING (cve_id)
LEFT JOIN cve_cwes w USING (cve_id)
LEFT JOIN cve_ssvc_latest a USING (cve_id)
LEFT JOIN cve_reference_flags r USING (cve_id)
LEFT JOIN kev_clean k USING (cve_id)
LEFT JOIN epss_latest e USING (cve_id)
WHERE c.vuln_status <> 'Rejected'
