-- uses: nvd_ssvc
-- Each CVE's most recent coordinator assessment.
SELECT cve_id, assessed_at, exploitation, automatable, technical_impact
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY cve_id
               ORDER BY assessed_at DESC NULLS LAST, source ASC NULLS LAST, exploitation ASC NULLS LAST,
                        automatable ASC NULLS LAST, technical_impact ASC NULLS LAST
           ) AS rn
    FROM nvd_ssvc
    WHERE role = 'CISA Coordinator'
)
WHERE rn = 1
