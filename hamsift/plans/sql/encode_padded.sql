SELECT message_id, list_resize(sequence, 128, padding) AS input_ids,
    list_transform(range(128), lambda i: (i < len(sequence))::INT) AS attention_mask,
    greatest(len(tokens) - 126, 0)::INT AS cut_tokens
FROM holdout_messages JOIN rewritten_texts ON text = message
