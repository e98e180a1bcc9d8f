SELECT DISTINCT delivery_id, kind, make_timestamp(epoch_us(received_at)) AS received_at,
    round(probability, 3) AS probability, predicted
FROM incoming_messages JOIN text_margins ON text = message
WHERE model_name = 'logistic_regression'
