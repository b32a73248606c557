-- uses: _epss_store
-- The 100 CVEs whose score rose most between the two latest stored days.
WITH days AS (SELECT DISTINCT score_date FROM _epss_store ORDER BY score_date DESC LIMIT 2),
latest AS (SELECT max(score_date) AS d FROM days),
previous AS (SELECT min(score_date) AS d FROM days)
SELECT n.cve_id, (SELECT d FROM previous) AS previous_date, (SELECT d FROM latest) AS latest_date,
       b.epss AS previous_epss, n.epss AS latest_epss, n.epss - b.epss AS change
FROM _epss_store n JOIN _epss_store b ON b.cve_id = n.cve_id
WHERE n.score_date = (SELECT d FROM latest) AND b.score_date = (SELECT d FROM previous)
ORDER BY change DESC, n.cve_id
LIMIT 100
