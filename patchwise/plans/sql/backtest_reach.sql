-- uses: backtest_dates, kev_clean, cve_mart, _epss_store
-- Why each catalog addition inside a window could or could not be ranked.
SELECT d.decision_date, k.cve_id, k.date_added,
       CASE WHEN m.cve_id IS NULL THEN 'not in NVD or rejected'
            WHEN m.published >= CAST(d.decision_date AS TIMESTAMP) THEN 'published after the decision date'
            WHEN NOT EXISTS (SELECT 1 FROM _epss_store s WHERE s.score_date = d.decision_date AND s.cve_id = k.cve_id)
                THEN 'not scored by EPSS that day'
            ELSE 'rankable' END AS reach
FROM backtest_dates d
JOIN kev_clean k ON k.date_added >= d.decision_date AND k.date_added < d.window_end
LEFT JOIN cve_mart m ON m.cve_id = k.cve_id
