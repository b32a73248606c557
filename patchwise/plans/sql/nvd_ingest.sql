-- uses: _nvd_store
-- Final record store: per CVE the accepted deduplicated row with the latest
-- last_modified, later batches (landed_at, then feed) winning ties.
SELECT cve_id, source_identifier, published, last_modified, vuln_status, description_en, metrics, cpes, feed
FROM _nvd_store
