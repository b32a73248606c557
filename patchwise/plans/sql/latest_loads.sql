-- The most recent load of each source.
SELECT source, version, row_count, strftime(loaded_at, '%Y-%m-%d %H:%M') AS loaded
FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY loaded_at DESC, version DESC NULLS LAST) AS rn FROM load_history)
WHERE rn = 1
