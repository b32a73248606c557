-- uses: _reasoned
-- The global patching order.
SELECT row_number() OVER (
           ORDER BY in_kev DESC,
                    CASE ssvc_decision WHEN 'act' THEN 0 WHEN 'attend' THEN 1 ELSE 2 END,
                    epss DESC NULLS LAST, cvss_score DESC NULLS LAST, published DESC, cve_id
       ) AS priority_rank,
       cve_id, published, in_kev, epss, cvss_score, exploitation, exploitation_evidence, automatable,
       technical_impact, ssvc_decision, remediation, remediation_days, forensic_investigation, priority_reason
FROM _reasoned
