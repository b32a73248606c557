-- uses: backtest_ranks
-- Coverage before and from 2025-01-01 per strategy and budget.
WITH b AS (SELECT unnest([100, 250, 500, 1000, 2500, 5000, 10000, 25000, 50000]) AS budget)
SELECT CASE WHEN decision_date < DATE '2025-01-01' THEN 'before 2025' ELSE 'from 2025' END AS period,
       strategy, b.budget,
       count(*) FILTER (WHERE rank <= b.budget) AS caught, count(*) AS exploited,
       round(count(*) FILTER (WHERE rank <= b.budget) / count(*), 4) AS coverage
FROM backtest_ranks CROSS JOIN b
GROUP BY 1, 2, 3
