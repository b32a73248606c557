-- uses: backtest_coverage
SELECT strategy, budget, coverage, previous_coverage
FROM (SELECT *, lag(coverage) OVER (PARTITION BY strategy ORDER BY budget) AS previous_coverage FROM backtest_coverage)
WHERE coverage < previous_coverage
