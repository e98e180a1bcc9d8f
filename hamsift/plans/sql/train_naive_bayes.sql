WITH prior AS (
    SELECT ln(max(class_rows) FILTER (is_spam = 1) / max(class_rows) FILTER (is_spam = 0)) AS odds
    FROM naive_bayes_model
), evidence AS (
    SELECT message_id, sum(tfidf * log_prob * (2 * is_spam - 1)) AS total
    FROM holdout_features JOIN naive_bayes_model USING (feature_name)
    GROUP BY message_id
)
SELECT message_id, is_spam, (odds + coalesce(total, 0) > 0)::INT AS predicted,
    odds + coalesce(total, 0) AS log_odds
FROM holdout_messages LEFT JOIN evidence USING (message_id), prior
WHERE message IS NOT NULL AND odds IS NOT NULL
