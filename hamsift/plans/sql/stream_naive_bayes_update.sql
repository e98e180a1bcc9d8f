WITH sums AS (
    SELECT is_spam, feature_name, sum(occurrences) AS total
    FROM winning_updates JOIN text_features ON digest = md5(message)
    GROUP BY ALL
), cells AS (
    SELECT is_spam, feature_name, coalesce(class_rows, 0) AS class_rows,
        coalesce(total * idf, 0) AS feature_sum
    FROM (SELECT *, unnest([0, 1]) AS is_spam FROM saved_features)
    LEFT JOIN (SELECT is_spam, count(*) AS class_rows FROM winning_updates GROUP BY ALL)
        USING (is_spam)
    LEFT JOIN sums USING (is_spam, feature_name)
    WHERE model_name = 'logistic_regression' AND feature_name <> 'intercept'
)
SELECT *, ln((feature_sum + 1) / sum(feature_sum + 1) OVER (PARTITION BY is_spam)) AS log_prob
FROM cells
