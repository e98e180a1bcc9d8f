SELECT message_id, words, tokens FROM messages JOIN text_tokens ON text = message
