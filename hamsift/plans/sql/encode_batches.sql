SELECT message_id, batch_no, is_spam AS labels, len(sequence)::INT AS sequence_length,
    list_resize(sequence, max(len(sequence)) OVER (PARTITION BY batch_no), padding) AS input_ids
FROM (SELECT *, (row_number() OVER (ORDER BY message_id) - 1) // 16 AS batch_no
    FROM dedupe_messages)
JOIN rewritten_texts ON text = message
