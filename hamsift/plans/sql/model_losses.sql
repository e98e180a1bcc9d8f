SELECT model_name,
    count(probability) AS probability_rows,
    avg(-ln(least(greatest(if(is_spam = 1, probability, 1 - probability), pow(2, -52)),
        1 - pow(2, -52))))
        FILTER (probability IS NOT NULL) AS log_loss,
    count(margin) AS margin_rows,
    avg(greatest(0, 1 - if(is_spam = 1, margin, -margin))) FILTER (margin IS NOT NULL) AS hinge_loss
FROM aligned_predictions
GROUP BY model_name
