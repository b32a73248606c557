-- uses: _epss_store
-- Per month from 2022-01 to 2026-10 without a stored day (stored = on or after 2026-09-01),
-- the earliest available day among days 1 to 3, not after 2026-10-15.
WITH days AS (SELECT DISTINCT score_date FROM _epss_store),
months AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2026-10-01', INTERVAL 1 MONTH)) AS DATE) AS month),
stored AS (SELECT DISTINCT CAST(date_trunc('month', score_date) AS DATE) AS month FROM days WHERE score_date >= DATE '2026-09-01'),
picks AS (
    SELECT CAST(date_trunc('month', score_date) AS DATE) AS month, min(score_date) AS score_date
    FROM days WHERE day(score_date) <= 3 AND score_date <= DATE '2026-10-15'
    GROUP BY 1
)
SELECT m.month, p.score_date
FROM months m JOIN picks p USING (month)
WHERE m.month NOT IN (SELECT month FROM stored)
