-- Full or incremental next sync at now = 2026-10-15 12:00, and its window.
WITH m AS (SELECT max(covered_until) AS mark FROM load_history WHERE source = 'nvd_sync')
SELECT CASE WHEN mark IS NULL OR mark < TIMESTAMP '2026-10-15 12:00:00' - INTERVAL 90 DAY THEN 'full' ELSE 'incremental' END AS mode,
       mark,
       CASE WHEN NOT (mark IS NULL OR mark < TIMESTAMP '2026-10-15 12:00:00' - INTERVAL 90 DAY) THEN mark - INTERVAL 1 DAY END AS window_start,
       CASE WHEN NOT (mark IS NULL OR mark < TIMESTAMP '2026-10-15 12:00:00' - INTERVAL 90 DAY) THEN TIMESTAMP '2026-10-15 12:00:00' END AS window_end
FROM m
