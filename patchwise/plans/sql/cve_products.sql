-- uses: _nvd_store
-- Vendor:product pairs of the vulnerable CPEs and the main pair (most strings).
WITH p AS (
    SELECT s.cve_id, string_split(c, ':')[4] AS vendor, string_split(c, ':')[5] AS product
    FROM _nvd_store s, unnest(s.cpes) AS t(c)
),
n AS (
    SELECT cve_id, vendor, product, count(*) AS n
    FROM p WHERE vendor IS NOT NULL AND product IS NOT NULL
    GROUP BY cve_id, vendor, product
),
main AS (
    SELECT cve_id, vendor, product
    FROM (SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY n DESC, vendor, product) AS rn FROM n)
    WHERE rn = 1
)
SELECT m.cve_id, m.vendor, m.product,
       (SELECT list_sort(list(n.vendor || ':' || n.product)) FROM n WHERE n.cve_id = m.cve_id) AS products,
       CAST((SELECT count(*) FROM n WHERE n.cve_id = m.cve_id) AS INTEGER) AS product_count
FROM main m
