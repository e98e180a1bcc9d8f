WITH classes AS (
    SELECT count(*) AS n, count(*) FILTER (is_spam = 1) AS spam FROM dedupe_messages
), sums AS (
    SELECT detector, position, count(message_id) AS doc_freq,
        coalesce(sum(occurrences) FILTER (is_spam = 0), 0) AS in_ham,
        coalesce(sum(occurrences) FILTER (is_spam = 1), 0) AS in_spam
    FROM (VALUES ('[CURRENCY]', 1), ('[NUMBER]', 2), ('[CURRENCY_OR_NUMBER]', 3))
        AS detectors(detector, position)
    LEFT JOIN training_counts ON feature_name = 'Custom TF-IDF__' || detector
    GROUP BY detector, position
), scored AS (
    SELECT *, ln((1 + n) / (1 + doc_freq)) + 1 AS idf, in_ham * idf AS ham_sum,
        in_spam * idf AS spam_sum,
        nullif((n - spam) / nullif(n, 0) * (ham_sum + spam_sum), 0) AS ham_due,
        nullif(spam / nullif(n, 0) * (ham_sum + spam_sum), 0) AS spam_due,
        (ham_sum - ham_due) ** 2 / ham_due + (spam_sum - spam_due) ** 2 / spam_due AS score
    FROM sums, classes
)
SELECT detector, doc_freq, idf, ham_sum, spam_sum, coalesce(score, 'NaN') AS chi2,
    row_number() OVER (ORDER BY score DESC NULLS LAST, position DESC) = 1 AS selected
FROM scored
