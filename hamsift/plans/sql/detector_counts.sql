SELECT message_id, currency_count, number_count, currency_count + number_count AS either_count
FROM messages JOIN text_matches ON text = message
