-- uses: _nvd_store
-- One row per reference link, tags defaulting to an empty list.
SELECT s.cve_id, r.url, r.source, coalesce(r.tags, []) AS tags
FROM _nvd_store s, unnest(s.refs) AS t(r)
WHERE r IS NOT NULL
