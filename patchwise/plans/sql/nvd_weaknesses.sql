-- uses: _nvd_store
-- Distinct English weakness ids per record, flagging specific CWE ids.
SELECT DISTINCT s.cve_id, w.source, w.type, d.value AS cwe, starts_with(d.value, 'CWE-') AS is_specific
FROM _nvd_store s, unnest(s.weaknesses) AS t(w), unnest(w.description) AS u(d)
WHERE w IS NOT NULL AND d IS NOT NULL AND d.lang = 'en'
