-- uses: _osv_cache
SELECT osv_id, modified, aliases, summary, cvss3_vector, cvss4_vector, vuln_key, fetched_at FROM _osv_cache
