SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_rows,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS a_right,
    count(*) FILTER (b.is_right AND NOT a.is_right) AS b_right,
    avg(a.size_words) FILTER (a.is_right AND NOT b.is_right) AS a_mean_words,
    avg(a.size_words) FILTER (b.is_right AND NOT a.is_right) AS b_mean_words
FROM sized_predictions a JOIN sized_predictions b USING (message_id)
WHERE a.model_name < b.model_name
GROUP BY ALL
