-- uses: _nvd_deduped
-- Per accepted batch: CVEs it adds, and CVEs it updates with a strictly later version.
WITH d AS (SELECT * FROM _nvd_deduped),
refused AS (
    SELECT feed
    FROM d
    GROUP BY feed
    HAVING count(*) FILTER (WHERE NOT coalesce(regexp_full_match(cve_id, 'CVE-\d{4}-\d{4,}'), false)) > 0
        OR count(*) FILTER (WHERE published IS NULL OR last_modified IS NULL OR vuln_status IS NULL) > 0
),
batches AS (SELECT feed, min(landed_at) AS batch_landed_at FROM nvd_records GROUP BY feed),
accepted AS (
    SELECT d.cve_id, d.last_modified, d.feed, b.batch_landed_at
    FROM d JOIN batches b USING (feed)
    WHERE feed NOT IN (SELECT feed FROM refused)
),
marked AS (
    SELECT a.*,
           (SELECT count(*) FROM accepted p
             WHERE p.cve_id = a.cve_id
               AND (p.batch_landed_at < a.batch_landed_at OR (p.batch_landed_at = a.batch_landed_at AND p.feed < a.feed))) AS seen,
           (SELECT max(p.last_modified) FROM accepted p
             WHERE p.cve_id = a.cve_id
               AND (p.batch_landed_at < a.batch_landed_at OR (p.batch_landed_at = a.batch_landed_at AND p.feed < a.feed))) AS stored
    FROM accepted a
)
SELECT feed,
       batch_landed_at AS landed_at,
       count(*) FILTER (WHERE seen = 0) AS new,
       count(*) FILTER (WHERE seen > 0 AND last_modified > stored) AS updated
FROM marked
GROUP BY feed, batch_landed_at
