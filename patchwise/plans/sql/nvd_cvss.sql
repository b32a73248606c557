-- uses: _nvd_store
-- One row per score under any cvssMetricV* key of the metrics object.
SELECT s.cve_id,
       k.key AS metric_key,
       e.value -> 'cvssData' ->> 'version' AS version,
       e.value ->> 'source' AS source,
       e.value ->> 'type' AS type,
       TRY_CAST(e.value -> 'cvssData' ->> 'baseScore' AS DOUBLE) AS score,
       e.value -> 'cvssData' ->> 'vectorString' AS vector,
       upper(coalesce(e.value -> 'cvssData' ->> 'baseSeverity', e.value ->> 'baseSeverity')) AS severity
FROM _nvd_store s, json_each(s.metrics) k, json_each(k.value) e
WHERE json_valid(s.metrics) AND starts_with(k.key, 'cvssMetricV') AND json_type(e.value) = 'OBJECT'
