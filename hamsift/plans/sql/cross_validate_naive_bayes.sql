WITH trained AS (
    SELECT * FROM (SELECT *, unnest([0, 1, 2]) AS left_out FROM stratified_folds)
    WHERE fold <> left_out
), sizes AS (
    SELECT left_out, count(*) AS n,
        ln(nullif(sum(is_spam), 0) / nullif(sum(1 - is_spam), 0)) AS prior
    FROM trained GROUP BY ALL
), kept AS (
    SELECT left_out, feature_name, ln((1 + n) / (1 + count(*))) + 1 AS idf,
        idf * sum(occurrences * (1 - is_spam)) AS ham, idf * sum(occurrences * is_spam) AS spam
    FROM trained JOIN training_counts USING (message_id, is_spam) JOIN sizes USING (left_out)
    GROUP BY left_out, feature_name, n
    HAVING if(feature_name LIKE 'TF-IDF%', 1000 * count(*) >= n AND 2 * count(*) <= n,
        feature_name IN (SELECT feature_name FROM fitted_features))
), fits AS (
    SELECT left_out, prior,
        (count(*) FILTER (feature_name LIKE 'TF-IDF%') + 1)::INT AS feature_count,
        sum(ham) AS ham_total, sum(spam) AS spam_total
    FROM sizes LEFT JOIN kept USING (left_out)
    GROUP BY left_out, prior
), verdicts AS (
    SELECT f.fold, feature_count, f.is_spam, prior + coalesce(sum(occurrences * idf * (
        ln((spam + 1) / (spam_total + feature_count)) - ln((ham + 1) / (ham_total + feature_count))
    )), 0) > 0 AS flagged
    FROM stratified_folds f
    JOIN fits ON fits.left_out = f.fold
    LEFT JOIN training_counts c USING (message_id)
    LEFT JOIN kept k ON k.left_out = f.fold AND k.feature_name = c.feature_name
    GROUP BY f.message_id, f.fold, f.is_spam, feature_count, prior
), folds AS (
    SELECT fold, feature_count,
        count(*) FILTER (is_spam = 1 AND flagged) AS tp,
        count(*) FILTER (is_spam = 0 AND flagged) AS fp,
        count(*) FILTER (is_spam = 1 AND NOT flagged) AS fn,
        count(*) FILTER (is_spam = 0 AND NOT flagged) AS tn,
        coalesce(1.25 * tp / nullif(1.25 * tp + 0.25 * fn + fp, 0), 0)::DOUBLE AS spam_f05
    FROM verdicts
    GROUP BY fold, feature_count
)
SELECT *, avg(spam_f05) OVER () AS mean_f05
FROM folds
WHERE (SELECT count(*) FROM class_weights WHERE class_rows >= 3) = 2
