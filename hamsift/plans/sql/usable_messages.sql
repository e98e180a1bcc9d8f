SELECT *, len(regexp_extract_all(message, '[^\t-\r\x1c-\x1f\x85\pZ]+')) AS size
FROM messages
WHERE message IS NOT NULL AND is_spam IN (0, 1)
