-- uses: _decided
-- Decisions and deadlines under every mission impact and exposure.
SELECT m.mission_impact, e.publicly_exposed, s.decision AS ssvc_decision, d.remediation,
       count(*) AS cves, count(*) FILTER (WHERE i.in_kev) AS in_kev
FROM _decided i
CROSS JOIN (VALUES ('low'), ('medium'), ('high')) m(mission_impact)
CROSS JOIN (VALUES ('yes'), ('no')) e(publicly_exposed)
LEFT JOIN (SELECT DISTINCT * FROM ssvc_rules) s
  ON s.exploitation = i.exploitation AND s.automatable = i.automatable AND s.technical_impact = i.technical_impact
 AND s.mission_impact = m.mission_impact
LEFT JOIN (SELECT DISTINCT * FROM deadline_rules) d
  ON d.in_kev = CASE WHEN i.in_kev THEN 'yes' ELSE 'no' END AND d.publicly_exposed = e.publicly_exposed
 AND d.automatable = i.automatable AND d.technical_impact = i.technical_impact
GROUP BY ALL
