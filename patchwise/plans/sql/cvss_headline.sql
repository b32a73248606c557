-- uses: cvss_choice, _cvss_rows, _nvd_store
-- Chosen scores per family as columns, the headline score, and primary/publisher disagreement.
WITH d AS (
    SELECT cve_id,
           max(score) FILTER (WHERE version = '3.1' AND provider = 'nvd') AS nvd31,
           max(score) FILTER (WHERE version = '3.1' AND provider = 'cna') AS cna31
    FROM _cvss_rows
    GROUP BY cve_id
)
SELECT s.cve_id,
       CASE WHEN c3.cve_id IS NOT NULL THEN c3.score WHEN c4.cve_id IS NOT NULL THEN c4.score ELSE c2.score END AS cvss_score,
       CASE WHEN c3.cve_id IS NOT NULL THEN c3.severity WHEN c4.cve_id IS NOT NULL THEN c4.severity ELSE c2.severity END AS cvss_severity,
       CASE WHEN c3.cve_id IS NOT NULL THEN '3' WHEN c4.cve_id IS NOT NULL THEN '4' WHEN c2.cve_id IS NOT NULL THEN '2' END AS cvss_version,
       c3.score AS cvss3_score, c3.vector AS cvss3_vector, c3.severity AS cvss3_severity, c3.provider AS cvss3_provider,
       c4.score AS cvss4_score, c4.vector AS cvss4_vector,
       c2.score AS cvss2_score, c2.vector AS cvss2_vector,
       d.nvd31 <> d.cna31 AS cvss3_sources_disagree
FROM _nvd_store s
LEFT JOIN cvss_choice c3 ON c3.cve_id = s.cve_id AND c3.family = '3'
LEFT JOIN cvss_choice c4 ON c4.cve_id = s.cve_id AND c4.family = '4'
LEFT JOIN cvss_choice c2 ON c2.cve_id = s.cve_id AND c2.family = '2'
LEFT JOIN d ON d.cve_id = s.cve_id
