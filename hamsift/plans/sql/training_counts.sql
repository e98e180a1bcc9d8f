SELECT message_id, is_spam, feature_name, occurrences
FROM dedupe_messages JOIN text_features ON digest = md5(message)
