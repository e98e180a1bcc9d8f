SELECT model_name, count(is_spam) AS tested_rows,
    count(*) FILTER (predicted = is_spam) AS right_rows,
    coalesce(right_rows / nullif(tested_rows, 0), 'NaN') AS accuracy
FROM text_margins LEFT JOIN (SELECT * FROM holdout_messages WHERE is_spam IN (0, 1))
    ON text = message
GROUP BY model_name
