-- uses: _decided, cve_ssvc_latest
-- Agreement of vector- and reference-derived inputs with the coordinator's assessment.
WITH r AS (
    SELECT d.* FROM _decided d WHERE cve_id IN (SELECT cve_id FROM cve_ssvc_latest)
),
l AS (
    SELECT 'automatable' AS input, ssvc_automatable AS a, CASE WHEN v_auto THEN 'yes' WHEN NOT v_auto THEN 'no' END AS d FROM r
    UNION ALL
    SELECT 'technical_impact', ssvc_technical_impact, CASE WHEN v_total THEN 'total' WHEN NOT v_total THEN 'partial' END FROM r
    UNION ALL
    SELECT 'exploitation', ssvc_exploitation, derived FROM r
),
names AS (SELECT unnest(['automatable', 'technical_impact', 'exploitation']) AS input)
SELECT n.input,
       count(l.a) FILTER (WHERE l.a IS NOT NULL AND l.d IS NOT NULL) AS compared,
       count(l.a) FILTER (WHERE l.a IS NOT NULL AND l.d IS NOT NULL AND l.a = l.d)
           / nullif(count(l.a) FILTER (WHERE l.a IS NOT NULL AND l.d IS NOT NULL), 0) AS agreement
FROM names n LEFT JOIN l USING (input)
GROUP BY n.input
