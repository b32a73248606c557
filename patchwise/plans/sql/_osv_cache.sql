-- The advisory cache: fetches in order (fetched_at, then modified text); a fetch replaces the
-- cached row when its modified text differs, so the kept row starts the last run of equal texts.
WITH r AS (
    SELECT *,
           list_sort(list_distinct(list_filter(list_concat(coalesce(aliases, []), [osv_id]), lambda a: a IS NOT NULL))) AS all_ids,
           list_filter(coalesce(severity, []), lambda s: s.type = 'CVSS_V3')[-1].score AS cvss3_vector,
           list_filter(coalesce(severity, []), lambda s: s.type = 'CVSS_V4')[-1].score AS cvss4_vector,
           lag(modified) OVER (PARTITION BY osv_id ORDER BY fetched_at, modified) AS prev,
           row_number() OVER (PARTITION BY osv_id ORDER BY fetched_at, modified) AS seq
    FROM osv_advisories
),
starts AS (SELECT * FROM r WHERE prev IS NULL OR prev <> modified),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY osv_id ORDER BY seq DESC) AS rn FROM starts) WHERE rn = 1)
SELECT osv_id, modified, all_ids AS aliases, summary, cvss3_vector, cvss4_vector,
       coalesce(list_min(list_filter(all_ids, lambda a: starts_with(a, 'CVE-'))), list_min(all_ids)) AS vuln_key,
       fetched_at, affected
FROM kept
