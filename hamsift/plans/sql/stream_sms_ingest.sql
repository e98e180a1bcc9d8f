SELECT min(line_id) AS first_line_id, message, kind, is_spam, count(*) AS copies
FROM sms_ingest
GROUP BY ALL
