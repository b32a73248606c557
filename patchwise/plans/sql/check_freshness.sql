-- Age of the latest load of each vulnerability source at 2026-10-15 12:00.
WITH l AS (
    SELECT 'nvd' AS source, (SELECT max(landed_at) FROM nvd_records) AS latest
    UNION ALL SELECT 'epss', (SELECT max(loaded_at) FROM epss_scores)
    UNION ALL SELECT 'kev', (SELECT max(loaded_at) FROM kev_entries)
)
SELECT source, latest,
       CAST(floor((epoch_us(TIMESTAMP '2026-10-15 12:00:00') - epoch_us(latest)) / 3600000000.0) AS BIGINT) AS age_hours,
       CASE WHEN latest < TIMESTAMP '2026-10-15 12:00:00' - INTERVAL 7 DAY THEN 'error'
            WHEN latest < TIMESTAMP '2026-10-15 12:00:00' - INTERVAL 2 DAY THEN 'warn' ELSE 'ok' END AS level
FROM l
