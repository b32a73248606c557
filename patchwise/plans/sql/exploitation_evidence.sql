-- uses: _decided
SELECT cve_id, exploitation, exploitation_evidence FROM _decided
