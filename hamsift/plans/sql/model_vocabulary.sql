WITH ordinary AS (
    SELECT DISTINCT unnest(regexp_extract_all(
        regexp_extract(feature_name, '(?s)^(?:Custom )?TF-IDF__(.*)', 1),
            '[^\t-\r\x1c-\x1f\x85\pZ]+')) AS token
    FROM saved_features
    WHERE model_name = 'linear_svm' AND weight IS NOT NULL
), special AS (
    SELECT unnest(['[UNK]', '[SEP]', '[PAD]', '[CLS]', '[MASK]']) AS token,
        unnest([1, 2, 3, 4, 5]) AS position
)
SELECT token, (row_number() OVER (ORDER BY position, token) - 1)::INT AS token_id,
    position > 0 AS is_special
FROM (
    SELECT token, 0 AS position FROM ordinary
    UNION ALL SELECT * FROM special WHERE token NOT IN (SELECT token FROM ordinary))
