-- Stored daily scores: each day's rows from its latest accepted load.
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
chosen AS (SELECT score_date, max(loaded_at) AS loaded_at FROM loads GROUP BY score_date)
SELECT s.score_date, s.cve_id, s.epss, s.percentile, s.model_version, s.loaded_at
FROM epss_scores s JOIN chosen c USING (score_date, loaded_at)
