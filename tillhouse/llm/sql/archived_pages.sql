-- What must come back from the archives, worked out from the pages themselves.
WITH payloads AS (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        sha1(payload) AS hex_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    -- Five hexadecimal digits make four characters of base32.
    array_to_string(list_transform(range(32), lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + ((('0x' || substr(hex_digest, 1 + place // 4 * 5, 5))::BIGINT >> (15 - place % 4 * 5)) & 31)
    ]), '') AS payload_digest,
    CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM payloads
