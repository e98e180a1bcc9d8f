SELECT date_trunc('hour', make_timestamp(epoch_us(coalesce(sent_at, received_at)))) AS hour_start,
    kind,
    count(*) AS deliveries, sum(predicted)::BIGINT AS flagged, avg(predicted) AS spam_rate
FROM (SELECT DISTINCT * FROM incoming_messages) JOIN text_margins ON text = message
WHERE model_name = 'logistic_regression'
GROUP BY ALL
