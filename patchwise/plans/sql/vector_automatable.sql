-- uses: _decided
-- Automatable from the first vector present, and the vector used.
SELECT cve_id, v_auto AS automatable, v_source AS vector_source FROM _decided
