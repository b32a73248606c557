-- uses: _osv_cache
SELECT osv_id, vuln_key FROM _osv_cache
