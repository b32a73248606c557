-- Distinct installed packages of successful resolver reports, canonical names.
SELECT DISTINCT asset, resolved_at,
       lower(regexp_replace(i.metadata.name, '[-_.]+', '-', 'g')) AS package,
       i.metadata.version AS version,
       coalesce(i.requested, false) AS is_direct
FROM resolver_reports, unnest(install) AS t(i)
WHERE status = 'ok' AND install IS NOT NULL AND i IS NOT NULL AND i.metadata.name IS NOT NULL
