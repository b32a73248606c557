-- uses: _nvd_store, kev_ingest, _epss_store
-- One row summarising the stored data.
WITH days AS (SELECT score_date, count(*) AS n FROM _epss_store GROUP BY score_date)
SELECT (SELECT count(*) FROM _nvd_store) AS nvd_rows,
       (SELECT count(*) FROM kev_ingest) AS kev_rows,
       (SELECT max(catalog_version) FROM kev_ingest) AS kev_version,
       (SELECT count(*) FROM days) AS epss_days,
       (SELECT min(score_date) FROM days) AS epss_first,
       (SELECT max(score_date) FROM days) AS epss_last,
       (SELECT n FROM days ORDER BY score_date DESC LIMIT 1) AS epss_latest_rows,
       (SELECT max(covered_until) FROM load_history WHERE source = 'nvd_sync') AS sync_mark,
       (SELECT max(loaded_at) FROM load_history) AS last_load
