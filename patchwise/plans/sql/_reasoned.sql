-- uses: _decided
-- Decided rows with the readable priority reason.
SELECT *,
       concat_ws('; ',
           CASE WHEN in_kev THEN CASE WHEN kev_ransomware THEN 'exploited in the wild (KEV, ransomware)' ELSE 'exploited in the wild (KEV)' END
                WHEN exploitation = 'poc' THEN 'public exploit (' || exploitation_evidence || ')' END,
           CASE WHEN automatable = 'yes' THEN 'automatable' END,
           CASE WHEN technical_impact = 'total' THEN 'total control' END,
           CASE WHEN epss IS NOT NULL THEN printf('EPSS %.1f%%', floor(epss * 1000) / 10) END,
           CASE WHEN cvss_score IS NOT NULL THEN printf('CVSS %.1f', cvss_score) END
       ) AS priority_reason
FROM _decided
