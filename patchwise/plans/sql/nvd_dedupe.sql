-- uses: _nvd_deduped
-- One version per (feed, CVE): the latest modification.
SELECT feed, cve_id, last_modified, vuln_status FROM _nvd_deduped
