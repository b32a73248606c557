-- Problem counts per landed score load (score day, load time).
SELECT score_date,
       loaded_at,
       count(*) AS row_count,
       count(*) - count(DISTINCT cve_id) AS duplicates,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(cve_id, 'CVE-\d{4}-\d{4,}'), false)) AS bad_ids,
       count(*) FILTER (WHERE epss IS NULL OR epss < 0 OR epss > 1) AS bad_scores,
       count(*) FILTER (WHERE percentile < 0 OR percentile > 1) AS bad_percentiles,
       (count(*) < 1
        OR count(*) - count(DISTINCT cve_id) > 0
        OR count(*) FILTER (WHERE NOT coalesce(regexp_full_match(cve_id, 'CVE-\d{4}-\d{4,}'), false)) > 0
        OR count(*) FILTER (WHERE epss IS NULL OR epss < 0 OR epss > 1) > 0
        OR count(*) FILTER (WHERE percentile < 0 OR percentile > 1) > 0) AS refused
FROM epss_scores
GROUP BY score_date, loaded_at
