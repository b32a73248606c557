-- uses: _epss_store
-- Scores of the latest stored day overall.
SELECT cve_id, score_date, epss, percentile
FROM _epss_store
WHERE score_date = (SELECT max(score_date) FROM _epss_store)
