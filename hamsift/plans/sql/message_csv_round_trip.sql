SELECT message_id, message, kind, is_spam FROM messages
