-- Size and SHA-256 of each landed feed's content against its CRLF key:value manifest.
WITH m AS (
    SELECT feed_name, manifest, content,
           list_filter(list_transform(string_split(manifest, chr(13) || chr(10)), lambda l: CASE WHEN strpos(l, ':') > 0 AND split_part(l, ':', 1) = 'size' THEN substr(l, strpos(l, ':') + 1) END), lambda x: x IS NOT NULL)[1] AS size_text,
           list_filter(list_transform(string_split(manifest, chr(13) || chr(10)), lambda l: CASE WHEN strpos(l, ':') > 0 AND split_part(l, ':', 1) = 'sha256' THEN substr(l, strpos(l, ':') + 1) END), lambda x: x IS NOT NULL)[1] AS sha_text
    FROM landed_feeds
)
SELECT feed_name,
       CASE WHEN size_text IS NOT NULL THEN coalesce(TRY_CAST(size_text AS BIGINT) = octet_length(encode(content)), false) END AS size_ok,
       lower(sha_text) = sha256(content) AS sha_ok,
       CASE WHEN manifest IS NULL THEN 'no manifest'
            WHEN coalesce(TRY_CAST(size_text AS BIGINT) = octet_length(encode(content)), false) AND coalesce(lower(sha_text) = sha256(content), false) THEN 'ok'
            ELSE 'mismatch' END AS status
FROM m
