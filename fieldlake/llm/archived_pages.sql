-- How each page is archived: of equal payloads the last is a response, and the others revisit it.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS sha1,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder
    FROM pages
), digits AS (
    -- Ten hexadecimal digits make eight of base 32.
    SELECT *, [
        (('0x' || substr(sha1, nth // 8 * 10 + 1, 10))::BIGINT >> (35 - nth % 8 * 5)) & 31
        FOR nth IN range(32)
    ] AS digits
    FROM payloads
)
SELECT page_id, payload_bytes,
    array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[digit + 1] FOR digit IN digits], '')
        AS payload_digest,
    if(page_id = holder, 'response', 'revisit') AS record_type,
    nullif(holder, page_id) AS refers_to
FROM digits
