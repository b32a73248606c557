-- uses: _decided
-- Total technical impact from the first vector present.
SELECT cve_id, v_total AS total_impact FROM _decided
