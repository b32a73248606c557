-- uses: backtest_ranks
-- Cases that the priority order and each rival catch, with an exact two-sided sign test.
WITH pairs AS (
    SELECT r.strategy AS rival, b.budget, p.rank <= b.budget AS ours, r.rank <= b.budget AS theirs
    FROM backtest_ranks r
    JOIN backtest_ranks p ON p.strategy = 'priority' AND p.decision_date = r.decision_date AND p.cve_id = r.cve_id
    CROSS JOIN (SELECT unnest([100, 250, 500, 1000, 2500, 5000, 10000, 25000, 50000]) AS budget) b
    WHERE r.strategy <> 'priority'
), counts AS (
    SELECT rival, budget,
           count(*) FILTER (ours AND theirs) AS both_caught,
           count(*) FILTER (ours AND NOT theirs) AS a,
           count(*) FILTER (theirs AND NOT ours) AS b,
           count(*) FILTER (NOT ours AND NOT theirs) AS neither
    FROM pairs GROUP BY ALL
)
SELECT rival, budget, both_caught AS both, a AS only_priority, b AS only_rival, neither,
       CASE WHEN a + b = 0 THEN 1.0 ELSE least(1.0, 2 * list_sum(list_transform(range(0, least(a, b) + 1),
           lambda k: exp(lgamma(a + b + 1) - lgamma(k + 1) - lgamma(a + b - k + 1) - (a + b) * ln(2))))) END AS p_value
FROM counts
