-- uses: nvd_cvss
-- Values outside inclusive bounds, per distinct value.
SELECT 'epss_scores' AS table_name, 'epss' AS column_name, epss AS value, count(*) AS rows
FROM epss_scores WHERE epss < 0 OR epss > 1 GROUP BY epss
UNION ALL
SELECT 'epss_scores', 'percentile', percentile, count(*)
FROM epss_scores WHERE percentile < 0 OR percentile > 1 GROUP BY percentile
UNION ALL
SELECT 'nvd_cvss', 'score', score, count(*)
FROM nvd_cvss WHERE score < 0 OR score > 10 GROUP BY score
