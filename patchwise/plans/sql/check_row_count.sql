SELECT * FROM (
    SELECT 'ssvc_rules' AS table_name, 36 AS expected, (SELECT count(*) FROM ssvc_rules) AS actual
    UNION ALL SELECT 'deadline_rules', 16, (SELECT count(*) FROM deadline_rules)
) WHERE expected <> actual
