SELECT message_id, best.model_name AS best_model, best.is_spam,
    if(best.is_right, best.model_name, 'transformer') AS right_model, best.size_words
FROM sized_predictions best JOIN sized_predictions rival USING (message_id)
WHERE best.model_name = (SELECT model_name FROM select_best_model WHERE is_best)
    AND rival.model_name = 'transformer' AND best.is_right <> rival.is_right
