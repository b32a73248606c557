-- uses: cve_mart, cvss_headline
SELECT cve_id, cvss3_score, cvss3_severity, expected
FROM (
    SELECT h.cve_id, h.cvss3_score, h.cvss3_severity,
           CASE WHEN h.cvss3_score = 0 THEN 'NONE' WHEN h.cvss3_score < 4.0 THEN 'LOW' WHEN h.cvss3_score < 7.0 THEN 'MEDIUM'
                WHEN h.cvss3_score < 9.0 THEN 'HIGH' ELSE 'CRITICAL' END AS expected
    FROM cvss_headline h JOIN cve_mart USING (cve_id)
    WHERE h.cvss3_score IS NOT NULL
)
WHERE cvss3_severity IS DISTINCT FROM expected
