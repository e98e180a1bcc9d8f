SELECT message_id, min(message_id) OVER (PARTITION BY message, kind, is_spam) AS first_id,
    message_id <> first_id AS is_duplicate
FROM messages
