SELECT message_id, coalesce(array_to_string(tokens, ' '), '') AS rewritten,
    len(tokens)::INT AS token_count
FROM messages JOIN rewritten_texts ON text = message
