-- uses: _nvd_store
-- Scalar fields, rejection flag, trimmed description and flattened tags per stored record.
SELECT cve_id, published, last_modified, vuln_status,
       vuln_status = 'Rejected' AS is_rejected,
       regexp_replace(description_en, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+$', '', 'g') AS description,
       coalesce(list_sort(list_distinct(flatten(list_transform(
           list_filter(cve_tags, lambda t: t IS NOT NULL AND t.tags IS NOT NULL), lambda t: t.tags)))), []) AS tags
FROM _nvd_store
