-- Scores of loads before 2026-10-15 10:00 with day 2026-10-15 replaced by its latest accepted load.
WITH ok AS (
    SELECT score_date, loaded_at
    FROM epss_scores
    GROUP BY score_date, loaded_at
    HAVING count(*) >= 1 AND count(*) = count(DISTINCT cve_id)
       AND count(*) FILTER (WHERE NOT coalesce(regexp_full_match(cve_id, 'CVE-\d{4}-\d{4,}'), false)) = 0
       AND count(*) FILTER (WHERE epss IS NULL OR epss < 0 OR epss > 1) = 0
       AND count(*) FILTER (WHERE percentile < 0 OR percentile > 1) = 0
),
store_loads AS (SELECT score_date, max(loaded_at) AS loaded_at FROM ok WHERE loaded_at < TIMESTAMP '2026-10-15 10:00:00' GROUP BY score_date),
new_load AS (SELECT score_date, max(loaded_at) AS loaded_at FROM ok WHERE score_date = DATE '2026-10-15' GROUP BY score_date),
chosen AS (
    SELECT * FROM store_loads WHERE score_date NOT IN (SELECT score_date FROM new_load)
    UNION ALL SELECT * FROM new_load
)
SELECT s.score_date, s.cve_id, s.epss, s.percentile, s.model_version, s.loaded_at
FROM epss_scores s JOIN chosen c USING (score_date, loaded_at)
