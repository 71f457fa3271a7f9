WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex, 1 + 10 * (n // 8), 10))::BIGINT >> (35 - 5 * (n % 8))) & 31)
        ] FOR n IN range(32)
    ], '') AS payload_digest,
    if(original IS NULL OR page_id = original, 'response', 'revisit') AS record_type,
    if(page_id = original, NULL, original) AS refers_to,
    NULL::VARCHAR AS fault
FROM payloads
