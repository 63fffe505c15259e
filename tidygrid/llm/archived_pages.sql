WITH matched AS (
    SELECT page_id, coalesce(html, '') AS payload,
        CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits,
        nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[CAST('0b' || bits[place:place + 4] AS INTEGER) + 1]
        FOR place IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to, CAST(NULL AS VARCHAR) AS problem
FROM matched
