-- uses: cve_mart, _cvss_rows
-- How often primary analysis and the publisher disagree on version-3.1 scores.
WITH d AS (
    SELECT cve_id,
           max(score) FILTER (WHERE version = '3.1' AND provider = 'nvd') AS nvd,
           max(score) FILTER (WHERE version = '3.1' AND provider = 'cna') AS cna
    FROM _cvss_rows GROUP BY cve_id
),
b AS (SELECT d.* FROM d JOIN cve_mart USING (cve_id) WHERE nvd IS NOT NULL AND cna IS NOT NULL)
SELECT count(*) AS cves,
       count(*) FILTER (WHERE nvd <> cna) / nullif(count(*), 0) AS differ,
       count(*) FILTER (WHERE abs(nvd::DECIMAL(3,1) - cna::DECIMAL(3,1)) >= 1) / nullif(count(*), 0) AS differ_by_1,
       count(*) FILTER (WHERE (nvd >= 7.0) <> (cna >= 7.0)) / nullif(count(*), 0) AS straddle_7
FROM b
