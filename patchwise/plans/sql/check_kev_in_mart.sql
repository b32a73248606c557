-- uses: kev_clean, cve_mart
SELECT DISTINCT cve_id FROM kev_clean WHERE cve_id NOT IN (SELECT cve_id FROM cve_mart)
