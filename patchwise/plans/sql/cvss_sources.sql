-- uses: cve_mart, cvss_headline
-- Per publication year from 2018: who supplied the chosen version-3 score.
SELECT CAST(year(m.published) AS INTEGER) AS year, count(*) AS cves,
       round(count(*) FILTER (WHERE h.cvss3_provider = 'nvd') / nullif(count(h.cvss3_provider), 0), 3) AS nvd,
       round(count(*) FILTER (WHERE h.cvss3_provider = 'cna') / nullif(count(h.cvss3_provider), 0), 3) AS cna,
       round(count(*) FILTER (WHERE h.cvss3_provider = 'other') / nullif(count(h.cvss3_provider), 0), 3) AS other,
       round(count(*) FILTER (WHERE h.cvss3_score IS NULL) / count(*), 3) AS none
FROM cve_mart m JOIN cvss_headline h USING (cve_id)
WHERE year(m.published) >= 2018
GROUP BY 1
ORDER BY 1
