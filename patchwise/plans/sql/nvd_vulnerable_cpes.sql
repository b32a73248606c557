-- uses: _nvd_store
-- Sorted distinct vulnerable product strings per stored record.
SELECT cve_id, cpes FROM _nvd_store
