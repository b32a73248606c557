-- uses: _osv_cache
-- Per flaw: sorted advisory ids, one summary (GHSA first, then id), first vectors by id.
SELECT vuln_key,
       list_sort(list_distinct(list(osv_id))) AS osv_ids,
       arg_min(summary, (NOT starts_with(osv_id, 'GHSA-'), osv_id)) FILTER (WHERE summary IS NOT NULL) AS summary,
       arg_min(cvss3_vector, osv_id) FILTER (WHERE cvss3_vector IS NOT NULL) AS cvss3_vector,
       arg_min(cvss4_vector, osv_id) FILTER (WHERE cvss4_vector IS NOT NULL) AS cvss4_vector
FROM _osv_cache
GROUP BY vuln_key
