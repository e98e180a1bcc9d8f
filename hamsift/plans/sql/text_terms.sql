WITH neighbours AS (
    SELECT digest, stem, lead(stem) OVER (PARTITION BY digest ORDER BY place) AS following
    FROM text_words JOIN word_stems USING (word)
)
SELECT digest, term, term_words, count(*) AS occurrences
FROM (
    SELECT digest, stem AS term, 1 AS term_words FROM neighbours
    UNION ALL SELECT digest, stem || ' ' || following, 2
        FROM neighbours WHERE following IS NOT NULL)
GROUP BY ALL
