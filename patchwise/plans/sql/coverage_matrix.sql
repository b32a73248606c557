-- uses: backtest_coverage
-- One row per strategy, coverage at the headline budgets.
SELECT strategy,
       max(coverage) FILTER (WHERE budget = 100) AS b100,
       max(coverage) FILTER (WHERE budget = 500) AS b500,
       max(coverage) FILTER (WHERE budget = 1000) AS b1000,
       max(coverage) FILTER (WHERE budget = 5000) AS b5000,
       max(coverage) FILTER (WHERE budget = 10000) AS b10000
FROM backtest_coverage
GROUP BY strategy
