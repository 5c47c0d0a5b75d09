WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
), judged AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM latest AS is_copy FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       IF(is_copy, 'revisit', 'response') AS record_type, IF(is_copy, latest, NULL) AS refers_to
FROM judged
