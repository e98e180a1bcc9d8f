SELECT *, if(message_id IN (SELECT message_id FROM messages), 'updated', 'inserted') AS outcome
FROM winning_updates
UNION ALL
SELECT message_id, message, kind, is_spam, 'kept' FROM messages
WHERE message_id NOT IN (SELECT message_id FROM winning_updates)
