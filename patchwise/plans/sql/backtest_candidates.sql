-- uses: backtest_dates, _epss_store, _decided, kev_clean
-- Scored, published, not yet catalogued CVEs of each decision date, decided point-in-time.
WITH c AS (
    SELECT d.decision_date, s.cve_id, s.epss, m.cvss_score, m.published,
           m.ssvc_exploitation, m.ssvc_automatable, m.ssvc_technical_impact, m.ssvc_assessed_at,
           m.v_auto, m.v_total, k.date_added AS kev_date_added,
           coalesce(m.ssvc_assessed_at < CAST(d.decision_date AS TIMESTAMP), false) AS assessed
    FROM backtest_dates d
    JOIN _epss_store s ON s.score_date = d.decision_date
    JOIN _decided m ON m.cve_id = s.cve_id
    LEFT JOIN kev_clean k ON k.cve_id = s.cve_id
    WHERE m.published < CAST(d.decision_date AS TIMESTAMP)
      AND (k.date_added IS NULL OR k.date_added >= d.decision_date)
),
i AS (
    SELECT *,
           CASE WHEN assessed AND ssvc_exploitation IN ('poc', 'active') THEN ssvc_exploitation ELSE 'none' END AS exploitation,
           CASE WHEN assessed THEN ssvc_automatable WHEN v_auto THEN 'yes' ELSE 'no' END AS automatable,
           CASE WHEN assessed THEN ssvc_technical_impact WHEN v_total THEN 'total' ELSE 'partial' END AS technical_impact
    FROM c
)
SELECT i.decision_date, i.cve_id, i.epss, i.cvss_score, i.exploitation, i.automatable, i.technical_impact,
       s.decision AS ssvc_decision, d.remediation, i.kev_date_added,
       coalesce(i.kev_date_added < i.decision_date + INTERVAL 30 DAY, false) AS exploited
FROM i
LEFT JOIN (SELECT DISTINCT * FROM ssvc_rules) s
  ON s.exploitation = i.exploitation AND s.automatable = i.automatable AND s.technical_impact = i.technical_impact
 AND s.mission_impact = 'medium'
LEFT JOIN (SELECT DISTINCT * FROM deadline_rules) d
  ON d.in_kev = 'no' AND d.publicly_exposed = 'yes' AND d.automatable = i.automatable AND d.technical_impact = i.technical_impact
