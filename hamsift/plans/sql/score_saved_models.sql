SELECT model_name, message_id, margin, predicted, probability
FROM messages JOIN text_margins ON text = message
