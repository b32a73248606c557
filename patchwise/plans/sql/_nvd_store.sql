-- uses: _nvd_deduped
-- The merged record store with its nested fields (see nvd_ingest).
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
    SELECT d.*, b.batch_landed_at
    FROM d JOIN batches b USING (feed)
    WHERE feed NOT IN (SELECT feed FROM refused)
),
picked AS (
    SELECT *,
           row_number() OVER (PARTITION BY cve_id ORDER BY last_modified DESC, batch_landed_at DESC, feed DESC) AS pick
    FROM accepted
)
SELECT picked.* EXCLUDE (pick, configurations, descriptions, metrics, feed),
       list_filter(descriptions, lambda x: x.lang = 'en')[1].value AS description_en,
       metrics,
       coalesce(list_sort(list_distinct(flatten(list_transform(
           list_filter(configurations, lambda c: c IS NOT NULL AND c.nodes IS NOT NULL),
           lambda c: flatten(list_transform(
               list_filter(c.nodes, lambda n: n IS NOT NULL AND n.cpe_match IS NOT NULL),
               lambda n: list_transform(list_filter(n.cpe_match, lambda m: m.vulnerable AND m.criteria IS NOT NULL), lambda m: m.criteria)
           ))
       )))), []) AS cpes,
       feed
FROM picked
WHERE pick = 1
