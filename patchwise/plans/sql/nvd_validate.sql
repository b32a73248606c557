-- uses: _nvd_deduped
-- Problem counts per deduplicated record batch (feed).
WITH d AS (SELECT * FROM _nvd_deduped)
SELECT feed,
       count(*) AS row_count,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(cve_id, 'CVE-\d{4}-\d{4,}'), false)) AS bad_ids,
       count(*) FILTER (WHERE published IS NULL OR last_modified IS NULL) AS missing_dates,
       count(*) FILTER (WHERE vuln_status IS NULL) AS missing_status,
       (count(*) FILTER (WHERE NOT coalesce(regexp_full_match(cve_id, 'CVE-\d{4}-\d{4,}'), false)) > 0
        OR count(*) FILTER (WHERE published IS NULL OR last_modified IS NULL) > 0
        OR count(*) FILTER (WHERE vuln_status IS NULL) > 0
        OR (count(*) < 1 AND starts_with(feed, 'nvdcve-'))) AS refused
FROM d
GROUP BY feed
