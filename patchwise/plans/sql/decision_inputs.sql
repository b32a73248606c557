-- uses: _decided
SELECT cve_id, automatable, automatable_source, technical_impact, technical_impact_source FROM _decided
