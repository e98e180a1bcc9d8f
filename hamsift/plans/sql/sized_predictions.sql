SELECT model_name, message_id, a.is_spam, predicted = a.is_spam AS is_right, size_words
FROM aligned_predictions a
JOIN (
    SELECT message_id, len(regexp_extract_all(message, '[^\t-\r\x1c-\x1f\x85\pZ]+'))::INT
        AS size_words
    FROM holdout_messages
) USING (message_id)
