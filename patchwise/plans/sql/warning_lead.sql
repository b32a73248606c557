-- uses: backtest_candidates, kev_clean
-- First decision date on which the priority order has a catalogued CVE within each budget.
WITH ranked AS (
    SELECT decision_date, cve_id, row_number() OVER (PARTITION BY decision_date ORDER BY
               CASE ssvc_decision WHEN 'act' THEN 0 WHEN 'attend' THEN 1 ELSE 2 END,
               epss DESC NULLS LAST, cvss_score DESC NULLS LAST, md5(cve_id), cve_id) AS rank
    FROM backtest_candidates
)
SELECT k.cve_id, b.budget, k.date_added,
       min(decision_date) FILTER (rank <= budget) AS first_warning,
       date_diff('day', min(decision_date) FILTER (rank <= budget), k.date_added) AS lead_days,
       count(*) FILTER (rank <= budget) AS warnings,
       count(*) AS dates
FROM ranked r
JOIN kev_clean k ON k.cve_id = r.cve_id
CROSS JOIN (SELECT unnest([100, 500, 1000, 5000, 10000]) AS budget) b
GROUP BY k.cve_id, b.budget, k.date_added
