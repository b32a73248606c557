-- uses: backtest_reach, backtest_ranks
WITH s AS (SELECT unnest(['random', 'cvss', 'epss', 'timeline_first', 'track_star_first', 'priority']) AS strategy),
r AS (SELECT strategy, count(*) AS ranked FROM backtest_ranks GROUP BY strategy),
k AS (SELECT count(*) FILTER (WHERE reach = 'rankable') AS rankable FROM backtest_reach)
SELECT s.strategy, coalesce(r.ranked, 0) AS ranked, k.rankable
FROM s LEFT JOIN r USING (strategy) CROSS JOIN k
WHERE coalesce(r.ranked, 0) <> k.rankable
