WITH bodies AS (
    SELECT page_id, coalesce(html, '') AS body, unhex(sha1(body))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, strlen(body) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * n + 1:5 * n + 5])::INTEGER + 1]
            FOR n IN range(32)], '') AS payload_digest,
       IF(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM bodies
