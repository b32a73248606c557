-- uses: _nvd_deduped
-- Store of batches landed before 2026-10-01 merged with later landings (later-or-equal wins).
WITH early AS (SELECT * FROM _nvd_deduped WHERE landed_at < TIMESTAMP '2026-10-01 00:00:00'),
refused AS (
    SELECT feed FROM early GROUP BY feed
    HAVING count(*) FILTER (WHERE NOT coalesce(regexp_full_match(cve_id, 'CVE-\d{4}-\d{4,}'), false)) > 0
        OR count(*) FILTER (WHERE published IS NULL OR last_modified IS NULL OR vuln_status IS NULL) > 0
),
batches AS (SELECT feed, min(landed_at) AS batch_landed_at FROM nvd_records GROUP BY feed),
store AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT e.*, row_number() OVER (PARTITION BY cve_id ORDER BY last_modified DESC, b.batch_landed_at DESC, feed DESC) AS pick
        FROM early e JOIN batches b USING (feed)
        WHERE feed NOT IN (SELECT feed FROM refused)
    ) WHERE pick = 1
),
incoming AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY cve_id
                   ORDER BY last_modified DESC NULLS LAST, metrics DESC NULLS LAST, landed_at DESC,
                            weaknesses IS NULL, refs IS NULL, cve_tags IS NULL,
                            list_filter(descriptions, lambda x: x.lang = 'en')[1].value IS NULL,
                            vuln_status ASC NULLS LAST, published DESC NULLS LAST, source_identifier ASC NULLS LAST) AS pick
        FROM nvd_records WHERE landed_at >= TIMESTAMP '2026-10-01 00:00:00'
    ) WHERE pick = 1 AND last_modified IS NOT NULL
),
winners AS (
    SELECT i.* FROM incoming i LEFT JOIN store s USING (cve_id)
    WHERE s.cve_id IS NULL OR i.last_modified >= s.last_modified
),
merged AS (
    SELECT * FROM store WHERE cve_id NOT IN (SELECT cve_id FROM winners)
    UNION ALL BY NAME
    SELECT * FROM winners
)
SELECT cve_id, source_identifier, published, last_modified, vuln_status,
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
FROM merged
