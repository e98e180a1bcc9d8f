WITH voters AS (
    SELECT unnest(['extra_trees', 'linear_svm', 'poly_svm', 'random_forest', 'rbf_svm']) AS name
), trios AS (
    SELECT [a.name, b.name, c.name] AS trio
    FROM voters a, voters b, voters c
    WHERE a.name < b.name AND b.name < c.name
), votes AS (
    SELECT trio, is_spam, (sum(predicted) >= 2)::INT AS predicted
    FROM trios JOIN aligned_predictions ON list_contains(trio, model_name)
    GROUP BY trio, message_id, is_spam
    HAVING count(*) = 3
), judged AS (
    SELECT array_to_string(trio, ',') AS members,
        count(*) FILTER (is_spam = 1 AND predicted = 1) AS tp,
        count(*) FILTER (is_spam = 0 AND predicted = 1) AS fp,
        count(*) FILTER (is_spam = 1 AND predicted = 0) AS fn,
        count(*) FILTER (is_spam = 0 AND predicted = 0) AS tn,
        coalesce(1.25 * tp / nullif(1.25 * tp + 0.25 * fn + fp, 0), 0)::DOUBLE AS spam_f05
    FROM trios LEFT JOIN votes USING (trio)
    GROUP BY trio
)
SELECT *, row_number() OVER (ORDER BY spam_f05 DESC, members) = 1 AS is_best FROM judged
