SELECT model_name,
    count(*) FILTER (is_spam = 1 AND predicted = 1) AS tp,
    count(*) FILTER (is_spam = 0 AND predicted = 1) AS fp,
    count(*) FILTER (is_spam = 1 AND predicted = 0) AS fn,
    count(*) FILTER (is_spam = 0 AND predicted = 0) AS tn,
    (tp + tn) / count(*) AS accuracy
FROM aligned_predictions
GROUP BY model_name
