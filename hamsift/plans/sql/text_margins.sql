WITH models AS (
    SELECT model_name, coalesce(max(weight) FILTER (feature_name = 'intercept'), 0) AS intercept
    FROM saved_features GROUP BY ALL
), sums AS (
    SELECT model_name, digest,
        sum(occurrences * idf * weight) / nullif(sqrt(sum((occurrences * idf) ** 2)), 0) AS total
    FROM text_features JOIN saved_features USING (feature_name)
    GROUP BY ALL
)
SELECT model_name, text, intercept + coalesce(total, 0) AS margin, (margin > 0)::INT AS predicted,
    if(model_name = 'logistic_regression', 1 / (1 + exp(-margin)), NULL) AS probability
FROM (SELECT *, md5(text) AS digest FROM all_texts, models) LEFT JOIN sums
    USING (model_name, digest)
