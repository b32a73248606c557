-- uses: backtest_candidates
-- NULLs in required columns, one row per column that has any.
SELECT * FROM (
    SELECT 'nvd_records' AS table_name, 'cve_id' AS column_name, count(*) FILTER (WHERE cve_id IS NULL) AS null_rows FROM nvd_records
    UNION ALL SELECT 'nvd_records', 'published', count(*) FILTER (WHERE published IS NULL) FROM nvd_records
    UNION ALL SELECT 'nvd_records', 'last_modified', count(*) FILTER (WHERE last_modified IS NULL) FROM nvd_records
    UNION ALL SELECT 'nvd_records', 'vuln_status', count(*) FILTER (WHERE vuln_status IS NULL) FROM nvd_records
    UNION ALL SELECT 'epss_scores', 'cve_id', count(*) FILTER (WHERE cve_id IS NULL) FROM epss_scores
    UNION ALL SELECT 'epss_scores', 'epss', count(*) FILTER (WHERE epss IS NULL) FROM epss_scores
    UNION ALL SELECT 'kev_entries', 'cve_id', count(*) FILTER (WHERE cve_id IS NULL) FROM kev_entries
    UNION ALL SELECT 'kev_entries', 'date_added', count(*) FILTER (WHERE date_added IS NULL) FROM kev_entries
    UNION ALL SELECT 'backtest_candidates', 'ssvc_decision', count(*) FILTER (WHERE ssvc_decision IS NULL) FROM backtest_candidates
)
WHERE null_rows > 0
