-- uses: _epss_store, epss_backfill_plan
-- Every day in the store during one upkeep: stored from 2026-09-01 on or loaded for a month without a day, then kept or removed.
WITH days AS (
    SELECT s.score_date, count(*) AS row_count, bool_or(p.score_date IS NOT NULL) AS loaded
    FROM _epss_store s LEFT JOIN (SELECT score_date FROM epss_backfill_plan) p USING (score_date)
    WHERE s.score_date >= DATE '2026-09-01' OR p.score_date IS NOT NULL
    GROUP BY s.score_date
)
SELECT score_date,
       row_count,
       CASE
           WHEN score_date < (SELECT max(score_date) FROM days) - INTERVAL 35 DAY
            AND score_date > min(score_date) OVER (PARTITION BY date_trunc('month', score_date)) THEN 'removed'
           WHEN loaded THEN 'loaded'
           ELSE 'kept'
       END AS action
FROM days
