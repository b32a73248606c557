-- uses: _reasoned
SELECT cve_id, priority_reason FROM _reasoned
