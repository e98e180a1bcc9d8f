SELECT message_id, message, kind, is_spam
FROM message_updates
WHERE message IS NOT NULL AND is_spam IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY labelled_at DESC, update_id DESC) = 1
