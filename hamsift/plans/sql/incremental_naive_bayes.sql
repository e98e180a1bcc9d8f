WITH learned AS (
    SELECT message, is_spam FROM dedupe_messages
    UNION ALL SELECT message, is_spam FROM (SELECT DISTINCT * FROM message_updates)
), sums AS (
    SELECT is_spam, feature_name, sum(occurrences) AS total
    FROM learned JOIN text_features ON digest = md5(message)
    GROUP BY ALL
), cells AS (
    SELECT is_spam, feature_name, coalesce(class_rows, 0) AS class_rows,
        coalesce(total, 0) * idf AS feature_sum
    FROM (SELECT *, unnest([0, 1]) AS is_spam FROM fitted_features)
    LEFT JOIN (SELECT is_spam, count(message) AS class_rows FROM learned GROUP BY ALL)
        USING (is_spam)
    LEFT JOIN sums USING (is_spam, feature_name)
)
SELECT *, ln((feature_sum + 1) / sum(feature_sum + 1) OVER (PARTITION BY is_spam)) AS log_prob
FROM cells
