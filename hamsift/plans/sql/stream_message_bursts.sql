WITH timed AS (
    SELECT DISTINCT delivery_id, message, epoch_us(least(sent_at, received_at)) AS micros,
        epoch_us(received_at) - micros > 3600000000 AS is_late
    FROM incoming_messages WHERE message IS NOT NULL
), paused AS (
    SELECT *, is_late OR coalesce(micros - lag(micros) OVER copies > 3600000000, true) AS begins
    FROM timed WINDOW copies AS (PARTITION BY message, is_late ORDER BY micros, delivery_id)
), numbered AS (
    SELECT *, sum(begins::INT) OVER copies AS burst_no
    FROM paused WINDOW copies AS (PARTITION BY message, is_late ORDER BY micros, delivery_id)
)
SELECT min(delivery_id) AS first_delivery_id, message, make_timestamp(min(micros)) AS first_at,
    make_timestamp(max(micros)) AS last_at, count(*) AS deliveries, is_late, predicted
FROM numbered JOIN text_margins ON text = message
WHERE model_name = 'logistic_regression'
GROUP BY message, is_late, burst_no, predicted
