-- uses: _nvd_store
-- One row per coordinator assessment with the first non-NULL value of each option.
WITH a AS (
    SELECT s.cve_id, e.value AS v, CAST(e.value -> 'ssvcData' -> 'options' AS JSON[]) AS opts
    FROM _nvd_store s, json_each(s.metrics -> 'ssvcV203') e
    WHERE json_valid(s.metrics) AND json_type(e.value) = 'OBJECT'
)
SELECT cve_id,
       v ->> 'source' AS source,
       v -> 'ssvcData' ->> 'role' AS role,
       TRY_CAST(regexp_replace(v -> 'ssvcData' ->> 'timestamp', '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) AS assessed_at,
       list_filter(list_transform(opts, lambda o: o ->> 'exploitation'), lambda x: x IS NOT NULL)[1] AS exploitation,
       list_filter(list_transform(opts, lambda o: o ->> 'automatable'), lambda x: x IS NOT NULL)[1] AS automatable,
       list_filter(list_transform(opts, lambda o: o ->> 'technicalImpact'), lambda x: x IS NOT NULL)[1] AS technical_impact
FROM a
