-- uses: backtest_ranks
-- Coverage per decision year and strategy at a monthly budget of 1,000.
SELECT CAST(year(decision_date) AS INTEGER) AS year, strategy,
       count(*) FILTER (WHERE rank <= 1000) AS caught, count(*) AS exploited,
       round(count(*) FILTER (WHERE rank <= 1000) / count(*), 4) AS coverage
FROM backtest_ranks
GROUP BY 1, 2
