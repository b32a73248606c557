-- uses: backtest_ranks, backtest_candidates
-- Caught, coverage, efficiency and budget share per strategy and monthly budget.
WITH b AS (SELECT unnest([100, 250, 500, 1000, 2500, 5000, 10000, 25000, 50000]) AS budget),
s AS (SELECT unnest(['random', 'cvss', 'epss', 'timeline_first', 'track_star_first', 'priority']) AS strategy),
cyc AS (SELECT count(*) AS cycles, avg(n) AS mean_candidates FROM (SELECT count(*) AS n FROM backtest_candidates GROUP BY decision_date)),
ex AS (SELECT count(*) FILTER (WHERE exploited) AS exploited FROM backtest_candidates),
caught AS (
    SELECT r.strategy, b.budget, count(*) FILTER (WHERE r.rank <= b.budget) AS caught
    FROM backtest_ranks r CROSS JOIN b GROUP BY r.strategy, b.budget
)
SELECT s.strategy, b.budget, coalesce(c.caught, 0) AS caught, ex.exploited,
       round(coalesce(c.caught, 0) / nullif(ex.exploited, 0), 4) AS coverage,
       round(coalesce(c.caught, 0) / nullif(b.budget * cyc.cycles, 0), 6) AS efficiency,
       round(b.budget / nullif(cyc.mean_candidates, 0), 4) AS budget_share
FROM s CROSS JOIN b CROSS JOIN cyc CROSS JOIN ex
LEFT JOIN caught c ON c.strategy = s.strategy AND c.budget = b.budget
