SELECT message_id, is_spam, (ntile(3) OVER (PARTITION BY is_spam ORDER BY message_id) - 1)::INT
    AS fold
FROM dedupe_messages
