SELECT 'nvd_records' AS table_name, 'vuln_status' AS column_name, vuln_status AS value, count(*) AS rows FROM nvd_records
WHERE vuln_status NOT IN ('Received', 'Awaiting Analysis', 'Undergoing Analysis', 'Analyzed', 'Modified', 'Deferred', 'Rejected') GROUP BY 3
UNION ALL
SELECT 'kev_entries', 'known_ransomware_use', known_ransomware_use, count(*) FROM kev_entries WHERE known_ransomware_use NOT IN ('Known', 'Unknown') GROUP BY 3
UNION ALL
SELECT 'asset_inventory', 'publicly_exposed', publicly_exposed, count(*) FROM asset_inventory WHERE publicly_exposed NOT IN ('yes', 'no') GROUP BY 3
UNION ALL
SELECT 'asset_inventory', 'mission_impact', mission_impact, count(*) FROM asset_inventory WHERE mission_impact NOT IN ('low', 'medium', 'high') GROUP BY 3
UNION ALL
SELECT 'resolver_reports', 'status', status, count(*) FROM resolver_reports WHERE status NOT IN ('ok', 'failed') GROUP BY 3
