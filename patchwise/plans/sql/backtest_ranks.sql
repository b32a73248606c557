-- uses: backtest_candidates
-- Six rankings of all candidates per date; rows of the later-exploited ones.
WITH r AS (
    SELECT decision_date, cve_id, exploited,
           count(*) OVER (PARTITION BY decision_date) AS candidates,
           row_number() OVER (PARTITION BY decision_date ORDER BY md5(cve_id), cve_id) AS random,
           row_number() OVER (PARTITION BY decision_date ORDER BY cvss_score DESC NULLS LAST, md5(cve_id), cve_id) AS cvss,
           row_number() OVER (PARTITION BY decision_date ORDER BY epss DESC NULLS LAST, md5(cve_id), cve_id) AS epss,
           row_number() OVER (PARTITION BY decision_date ORDER BY
               CASE remediation WHEN '3 days & forensic investigation' THEN 0 WHEN '3 days' THEN 1 WHEN '14 days' THEN 2 WHEN '60 days' THEN 3 ELSE 4 END,
               CASE ssvc_decision WHEN 'act' THEN 0 WHEN 'attend' THEN 1 ELSE 2 END,
               epss DESC NULLS LAST, cvss_score DESC NULLS LAST, md5(cve_id), cve_id) AS timeline_first,
           row_number() OVER (PARTITION BY decision_date ORDER BY
               CASE ssvc_decision WHEN 'act' THEN 0 WHEN 'attend' THEN 1 WHEN 'track*' THEN 2 ELSE 3 END,
               epss DESC NULLS LAST, md5(cve_id), cve_id) AS track_star_first,
           row_number() OVER (PARTITION BY decision_date ORDER BY
               CASE ssvc_decision WHEN 'act' THEN 0 WHEN 'attend' THEN 1 ELSE 2 END,
               epss DESC NULLS LAST, cvss_score DESC NULLS LAST, md5(cve_id), cve_id) AS priority
    FROM backtest_candidates
)
SELECT decision_date, cve_id, strategy, rank, candidates
FROM r
UNPIVOT (rank FOR strategy IN (random, cvss, epss, timeline_first, track_star_first, priority))
WHERE exploited
