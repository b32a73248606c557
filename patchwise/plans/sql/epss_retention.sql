-- Per stored day: rows, and kept when within 35 days of the latest or first of its month.
WITH loads AS (
    SELECT score_date, loaded_at
    FROM epss_scores
    GROUP BY score_date, loaded_at
    HAVING count(*) >= 1
       AND count(*) = count(DISTINCT cve_id)
       AND count(*) FILTER (WHERE NOT coalesce(regexp_full_match(cve_id, 'CVE-\d{4}-\d{4,}'), false)) = 0
       AND count(*) FILTER (WHERE epss IS NULL OR epss < 0 OR epss > 1) = 0
       AND count(*) FILTER (WHERE percentile < 0 OR percentile > 1) = 0
),
chosen AS (SELECT score_date, max(loaded_at) AS loaded_at FROM loads GROUP BY score_date),
days AS (
    SELECT s.score_date, count(*) AS row_count
    FROM epss_scores s JOIN chosen c USING (score_date, loaded_at)
    GROUP BY s.score_date
)
SELECT score_date,
       row_count,
       score_date >= (SELECT max(score_date) FROM days) - INTERVAL 35 DAY
           OR score_date = min(score_date) OVER (PARTITION BY date_trunc('month', score_date)) AS kept
FROM days
