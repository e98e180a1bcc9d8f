WITH decoded AS (
    SELECT line_id, try(decode(raw_line)) AS line
        FROM sms_lines WHERE member_name NOT LIKE '%readme'
), cut AS (
    SELECT line_id, regexp_extract(
        regexp_replace(line, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'),
        '(?s)^(.*?)[\t-\r\x1c-\x1f\x85\pZ]+(.*)$', ['tag', 'message']) AS parts
    FROM decoded
)
SELECT line_id, parts.message AS message, 'sms' AS kind, (parts.tag = 'spam')::INT AS is_spam
FROM cut
WHERE parts.message <> ''
