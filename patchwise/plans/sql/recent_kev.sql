-- uses: cve_mart, kev_clean
-- Catalog additions of the last 60 days before the latest one, newest first.
SELECT cve_id, vendor, product, kev_date_added, kev_ransomware, CAST(published AS DATE) AS published,
       epss_percentile, cvss_score, coalesce(epss_percentile >= 0.9, false) AS high_percentile
FROM cve_mart
WHERE kev_date_added >= (SELECT max(date_added) FROM kev_clean) - INTERVAL 60 DAY
ORDER BY kev_date_added DESC, cve_id
