SELECT 'kev_entries' AS table_name, 'catalog_version,cve_id' AS key_columns,
       coalesce(catalog_version, '') || '|' || coalesce(cve_id, '') AS key_value, count(*) AS rows
FROM kev_entries GROUP BY catalog_version, cve_id HAVING count(*) > 1
UNION ALL
SELECT 'epss_scores', 'score_date,loaded_at,cve_id',
       coalesce(CAST(score_date AS VARCHAR), '') || '|' || coalesce(CAST(loaded_at AS VARCHAR), '') || '|' || coalesce(cve_id, ''), count(*)
FROM epss_scores GROUP BY score_date, loaded_at, cve_id HAVING count(*) > 1
UNION ALL
SELECT 'nvd_records', 'feed,cve_id', coalesce(feed, '') || '|' || coalesce(cve_id, ''), count(*)
FROM nvd_records GROUP BY feed, cve_id HAVING count(*) > 1
UNION ALL
SELECT 'osv_advisories', 'osv_id,modified', coalesce(osv_id, '') || '|' || coalesce(modified, ''), count(*)
FROM osv_advisories GROUP BY osv_id, modified HAVING count(*) > 1
UNION ALL
SELECT 'asset_inventory', 'name', coalesce(name, ''), count(*)
FROM asset_inventory GROUP BY name HAVING count(*) > 1
