-- Coverage of both decision tables: every input combination exactly once.
WITH s AS (
    SELECT e, a, t, m, (SELECT count(*) FROM ssvc_rules r WHERE r.exploitation = e AND r.automatable = a AND r.technical_impact = t AND r.mission_impact = m) AS n
    FROM unnest(['none', 'poc', 'active']) x(e), unnest(['yes', 'no']) y(a), unnest(['partial', 'total']) z(t), unnest(['low', 'medium', 'high']) w(m)
),
d AS (
    SELECT k, x, a, t, (SELECT count(*) FROM deadline_rules r WHERE r.in_kev = k AND r.publicly_exposed = x AND r.automatable = a AND r.technical_impact = t) AS n
    FROM unnest(['yes', 'no']) p(k), unnest(['yes', 'no']) q(x), unnest(['yes', 'no']) y(a), unnest(['partial', 'total']) z(t)
)
SELECT 'ssvc_rules' AS table_name, (SELECT count(*) FROM ssvc_rules) AS rows,
       count(*) FILTER (WHERE n = 0) AS missing, count(*) FILTER (WHERE n > 1) AS repeated FROM s
UNION ALL
SELECT 'deadline_rules', (SELECT count(*) FROM deadline_rules),
       count(*) FILTER (WHERE n = 0), count(*) FILTER (WHERE n > 1) FROM d
