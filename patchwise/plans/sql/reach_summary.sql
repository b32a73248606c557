-- uses: backtest_reach
-- Additions per reach class, largest first.
SELECT reach, count(*) AS additions, round(count(*) / (SELECT count(*) FROM backtest_reach), 3) AS share
FROM backtest_reach
GROUP BY reach
ORDER BY additions DESC, reach
