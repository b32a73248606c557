-- uses: backtest_candidates, _epss_store
-- Expected against actual later exploitation per model version and tenth of the score.
SELECT s.model_version, CAST(least(floor(c.epss * 10), 9) AS INTEGER) AS band, count(*) AS candidates,
       count(*) FILTER (WHERE c.exploited) AS exploited, avg(c.epss) AS expected,
       count(*) FILTER (WHERE c.exploited) / count(*) AS actual
FROM backtest_candidates c
JOIN _epss_store s ON s.score_date = c.decision_date AND s.cve_id = c.cve_id
GROUP BY ALL
