-- uses: _decided
SELECT cve_id, ssvc_decision FROM _decided
