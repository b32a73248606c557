-- uses: _decided
SELECT cve_id, remediation, remediation_days, forensic_investigation FROM _decided
