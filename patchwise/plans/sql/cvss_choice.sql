-- uses: _cvss_rows
-- Per CVE and family the score to trust: nvd, cna, other; newer version; higher score.
SELECT cve_id, family, provider, version, source, score, vector, severity
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY cve_id, family
               ORDER BY CASE provider WHEN 'nvd' THEN 0 WHEN 'cna' THEN 1 ELSE 2 END,
                        TRY_CAST(version AS DOUBLE) DESC NULLS LAST, score DESC NULLS LAST,
                        vector ASC NULLS FIRST, source ASC NULLS FIRST
           ) AS rn
    FROM _cvss_rows
    WHERE family IS NOT NULL
)
WHERE rn = 1
