-- uses: cve_mart
-- Mart rows with vector-derived inputs, exploitation, decision inputs, decision and deadline
-- at mission impact 'medium' and exposure 'yes'.
WITH v AS (
    SELECT m.*,
           CASE WHEN cvss3_vector IS NOT NULL THEN list_has_all(string_split(cvss3_vector, '/'), ['AV:N', 'AC:L', 'PR:N', 'UI:N'])
                WHEN cvss4_vector IS NOT NULL THEN list_has_all(string_split(cvss4_vector, '/'), ['AV:N', 'AC:L', 'AT:N', 'PR:N', 'UI:N'])
                WHEN cvss2_vector IS NOT NULL THEN list_has_all(string_split(cvss2_vector, '/'), ['AV:N', 'AC:L', 'Au:N']) END AS v_auto,
           CASE WHEN cvss3_vector IS NOT NULL THEN list_has_all(string_split(cvss3_vector, '/'), ['C:H', 'I:H'])
                WHEN cvss4_vector IS NOT NULL THEN list_has_all(string_split(cvss4_vector, '/'), ['VC:H', 'VI:H'])
                WHEN cvss2_vector IS NOT NULL THEN list_has_all(string_split(cvss2_vector, '/'), ['C:C', 'I:C']) END AS v_total,
           CASE WHEN cvss3_vector IS NOT NULL THEN 'cvss3' WHEN cvss4_vector IS NOT NULL THEN 'cvss4'
                WHEN cvss2_vector IS NOT NULL THEN 'cvss2' END AS v_source,
           CASE WHEN in_kev THEN 'active' WHEN has_exploit_ref THEN 'poc' ELSE 'none' END AS derived
    FROM cve_mart m
),
i AS (
    SELECT v.*,
           CASE WHEN ssvc_exploitation = 'active' OR derived = 'active' THEN 'active'
                WHEN ssvc_exploitation = 'poc' OR derived = 'poc' THEN 'poc' ELSE 'none' END AS exploitation,
           CASE WHEN in_kev THEN 'kev' WHEN ssvc_exploitation IN ('poc', 'active') THEN 'cisa'
                WHEN has_exploit_ref THEN 'nvd exploit reference' ELSE 'no evidence' END AS exploitation_evidence,
           coalesce(ssvc_automatable, CASE WHEN v_auto THEN 'yes' WHEN NOT v_auto THEN 'no' END, 'no') AS automatable,
           CASE WHEN ssvc_automatable IS NOT NULL THEN 'cisa' WHEN v_auto IS NOT NULL THEN v_source ELSE 'unknown' END AS automatable_source,
           coalesce(ssvc_technical_impact, CASE WHEN v_total THEN 'total' WHEN NOT v_total THEN 'partial' END, 'partial') AS technical_impact,
           CASE WHEN ssvc_technical_impact IS NOT NULL THEN 'cisa' WHEN v_total IS NOT NULL THEN v_source ELSE 'unknown' END AS technical_impact_source
    FROM v
)
SELECT i.*, s.decision AS ssvc_decision, d.remediation,
       CASE WHEN starts_with(d.remediation, '3 days') THEN 3 WHEN starts_with(d.remediation, '14 days') THEN 14
            WHEN starts_with(d.remediation, '60 days') THEN 60 END AS remediation_days,
       contains(d.remediation, 'forensic') AS forensic_investigation
FROM i
LEFT JOIN (SELECT DISTINCT * FROM ssvc_rules) s
  ON s.exploitation = i.exploitation AND s.automatable = i.automatable AND s.technical_impact = i.technical_impact
 AND s.mission_impact = 'medium'
LEFT JOIN (SELECT DISTINCT * FROM deadline_rules) d
  ON d.in_kev = CASE WHEN i.in_kev THEN 'yes' ELSE 'no' END AND d.publicly_exposed = 'yes'
 AND d.automatable = i.automatable AND d.technical_impact = i.technical_impact
