-- uses: backtest_by_period
-- One row per strategy, coverage before and from 2025 at budget 1,000.
SELECT strategy,
       max(coverage) FILTER (WHERE period = 'before 2025' AND budget = 1000) AS before_2025,
       max(coverage) FILTER (WHERE period = 'from 2025' AND budget = 1000) AS from_2025
FROM backtest_by_period
GROUP BY strategy
