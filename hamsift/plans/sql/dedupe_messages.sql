SELECT min(message_id) AS message_id, message, kind, is_spam, count(*) AS copies
FROM usable_messages
GROUP BY message, kind, is_spam
