WITH ranked AS (
    SELECT side, feature_name,
        row_number() OVER (PARTITION BY side ORDER BY if(side = 'Ham', weight, -weight),
            feature_name) AS place
    FROM (SELECT *, unnest(['Ham', 'Spam']) AS side FROM saved_features)
    WHERE model_name = 'linear_svm' AND isfinite(weight) AND feature_name <> 'intercept'
), entries AS (
    SELECT * FROM ranked JOIN complete_token_vectors ON feature_name = 'TF-IDF__' || token
    WHERE place <= 10 AND NOT contains(token, ' ')
)
SELECT a.side AS side_a, a.token AS token_a, b.side AS side_b, b.token AS token_b,
    if(a.is_zero OR b.is_zero, 0, list_cosine_similarity(a.vector, b.vector)) AS similarity
FROM entries a JOIN entries b ON (a.side, a.place) < (b.side, b.place)
