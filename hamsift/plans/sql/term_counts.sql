SELECT message_id, term, term_words, occurrences
FROM messages JOIN text_terms ON digest = md5(message)
