WITH labelled AS (
    SELECT 'messages' AS table_name, message_id, message, is_spam FROM messages
    UNION ALL SELECT 'holdout_messages', message_id, message, is_spam FROM holdout_messages
    UNION ALL SELECT 'message_updates', message_id, message, is_spam FROM message_updates
)
SELECT table_name,
    count(message_id) AS total_rows,
    count(message_id) FILTER (message IS NULL) AS null_messages,
    count(message_id) FILTER (message = '') AS empty_messages,
    count(message_id) FILTER (is_spam IS NULL OR is_spam NOT IN (0, 1)) AS bad_labels,
    count(message) FILTER (is_spam = 0) AS usable_ham,
    count(message) FILTER (is_spam = 1) AS usable_spam,
    total_rows > 0 AND usable_ham + usable_spam = total_rows AS is_clean,
    usable_ham > 0 AND usable_spam > 0 AS is_trainable
FROM (SELECT unnest(['messages', 'holdout_messages', 'message_updates']) AS table_name)
LEFT JOIN labelled USING (table_name)
GROUP BY table_name
