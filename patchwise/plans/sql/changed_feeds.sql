-- Landed feeds whose content hash differs from the latest logged load of that feed.
WITH last AS (
    SELECT version, sha256 FROM (
        SELECT *, row_number() OVER (PARTITION BY version ORDER BY loaded_at DESC) AS rn
        FROM load_history WHERE source = 'nvd'
    ) WHERE rn = 1
)
SELECT f.feed_name, upper(sha256(f.content)) AS sha256
FROM landed_feeds f LEFT JOIN last l ON l.version = f.feed_name
WHERE NOT coalesce(upper(l.sha256) = upper(sha256(f.content)), false)
