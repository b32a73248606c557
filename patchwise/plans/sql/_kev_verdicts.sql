-- Per catalog version (in release order): entries, problems and acceptance,
-- with the 95% rule against the previously accepted version.
WITH RECURSIVE entries AS (
    SELECT *
    FROM kev_entries
    WHERE cve_id IS NOT NULL OR vendor_project IS NOT NULL OR product IS NOT NULL OR vulnerability_name IS NOT NULL
       OR date_added IS NOT NULL OR short_description IS NOT NULL OR required_action IS NOT NULL
       OR due_date IS NOT NULL OR known_ransomware_use IS NOT NULL OR notes IS NOT NULL OR cwes IS NOT NULL
),
marked AS (
    SELECT *,
           CASE
               WHEN coalesce(regexp_replace(cve_id, '^\s+|\s+$', '', 'g'), '') = ''
                 OR coalesce(regexp_replace(vendor_project, '^\s+|\s+$', '', 'g'), '') = ''
                 OR coalesce(regexp_replace(product, '^\s+|\s+$', '', 'g'), '') = ''
                 OR coalesce(regexp_replace(vulnerability_name, '^\s+|\s+$', '', 'g'), '') = ''
                 OR coalesce(regexp_replace(date_added, '^\s+|\s+$', '', 'g'), '') = '' THEN 'missing field'
               WHEN NOT regexp_full_match(cve_id, 'CVE-\d{4}-\d{4,}') THEN 'bad id'
           END AS early
    FROM entries
),
ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY catalog_version, cve_id
               ORDER BY (CASE WHEN regexp_full_match(date_added, '\d{4}-\d{2}-\d{2}') AND try_strptime(date_added, '%Y-%m-%d') IS NOT NULL THEN 0 ELSE 1 END), date_added
           ) AS n
    FROM marked
    WHERE early IS NULL
),
problems AS (
    SELECT catalog_version, count(*) AS problems
    FROM (
        SELECT catalog_version FROM marked WHERE early IS NOT NULL
        UNION ALL
        SELECT catalog_version FROM ranked
        WHERE n > 1 OR NOT (regexp_full_match(date_added, '\d{4}-\d{2}-\d{2}') AND try_strptime(date_added, '%Y-%m-%d') IS NOT NULL)
    )
    GROUP BY catalog_version
),
versions AS (
    SELECT v.catalog_version, v.date_released, v.loaded_at, coalesce(e.entries, 0) AS entries, coalesce(p.problems, 0) AS problems,
           row_number() OVER (ORDER BY v.date_released, v.catalog_version) AS seq
    FROM (SELECT catalog_version, min(date_released) AS date_released, max(loaded_at) AS loaded_at FROM kev_entries GROUP BY catalog_version) v
    LEFT JOIN (SELECT catalog_version, count(*) AS entries FROM entries GROUP BY catalog_version) e USING (catalog_version)
    LEFT JOIN problems p USING (catalog_version)
),
chain AS (
    SELECT seq, catalog_version, date_released, loaded_at, entries, problems,
           CAST(NULL AS BIGINT) AS stored_entries,
           (problems = 0 AND entries > 0) AS accepted,
           CASE WHEN problems = 0 AND entries > 0 THEN entries END AS stored_after
    FROM versions WHERE seq = 1
    UNION ALL
    SELECT v.seq, v.catalog_version, v.date_released, v.loaded_at, v.entries, v.problems,
           c.stored_after,
           (v.problems = 0 AND v.entries > 0 AND NOT coalesce(v.entries < 0.95 * c.stored_after, false)),
           CASE WHEN v.problems = 0 AND v.entries > 0 AND NOT coalesce(v.entries < 0.95 * c.stored_after, false)
                THEN v.entries ELSE c.stored_after END
    FROM versions v JOIN chain c ON v.seq = c.seq + 1
)
SELECT * FROM chain
