SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS scored_on,
    count(*) FILTER (is_spam = 1 AND predicted = 1) AS tp,
    count(*) FILTER (is_spam = 0 AND predicted = 1) AS fp,
    count(*) FILTER (is_spam = 1 AND predicted = 0) AS fn,
    count(*) FILTER (is_spam = 0 AND predicted = 0) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 'NaN') AS spam_precision, (tp + tn) / count(*) AS accuracy
FROM aligned_predictions
JOIN (SELECT DISTINCT model_name, message_id, scored_at FROM model_outputs)
    USING (model_name, message_id)
GROUP BY model_name, scored_on
