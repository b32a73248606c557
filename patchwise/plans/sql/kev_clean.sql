-- uses: kev_ingest
-- The stored catalog with trimmed text and the ransomware flag.
SELECT cve_id,
       regexp_replace(vendor_project, '^[\s ]+|[\s ]+$', '', 'g') AS vendor_project,
       regexp_replace(product, '^[\s ]+|[\s ]+$', '', 'g') AS product,
       regexp_replace(vulnerability_name, '^[\s ]+|[\s ]+$', '', 'g') AS vulnerability_name,
       regexp_replace(short_description, '^[\s ]+|[\s ]+$', '', 'g') AS short_description,
       regexp_replace(required_action, '^[\s ]+|[\s ]+$', '', 'g') AS required_action,
       date_added, due_date,
       coalesce(regexp_replace(known_ransomware_use, '^[\s ]+|[\s ]+$', '', 'g') = 'Known', false) AS kev_ransomware,
       cwes, catalog_version
FROM kev_ingest
