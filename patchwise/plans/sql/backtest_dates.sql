-- uses: _epss_store, kev_clean
-- Each month's first stored score day from 2022-01-01 whose 30-day window ends by the last addition.
WITH firsts AS (SELECT min(score_date) AS d FROM _epss_store GROUP BY date_trunc('month', score_date))
SELECT d AS decision_date, CAST(d + INTERVAL 30 DAY AS DATE) AS window_end
FROM firsts
WHERE d >= DATE '2022-01-01' AND d + INTERVAL 30 DAY <= (SELECT max(date_added) FROM kev_clean)
