WITH listed AS (
    SELECT digest, list(word ORDER BY place) AS words, list(stem ORDER BY place) AS tokens
    FROM text_words JOIN word_stems USING (word)
    GROUP BY digest
)
SELECT text, coalesce(words, []) AS words, coalesce(tokens, []) AS tokens
FROM all_texts LEFT JOIN listed ON digest = md5(text)
