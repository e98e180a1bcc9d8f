WITH sums AS (
    SELECT is_spam, feature_name, sum(occurrences) AS total FROM training_counts GROUP BY ALL
), cells AS (
    SELECT is_spam, feature_name, class_rows, coalesce(total, 0) * idf AS feature_sum
    FROM (SELECT * FROM fitted_features JOIN class_weights ON true)
    LEFT JOIN sums USING (is_spam, feature_name)
)
SELECT *, ln((feature_sum + 1) / sum(feature_sum + 1) OVER (PARTITION BY is_spam)) AS log_prob
FROM cells
WHERE (SELECT count(*) FROM class_weights) = 2
