WITH cut AS MATERIALIZED (
    SELECT md5(text) AS digest, regexp_extract_all(lowered, '[\pL\pN_$£€]+') AS pieces
    FROM lowered_texts
), placed AS (
    SELECT digest, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS word
    FROM cut
)
SELECT * FROM placed
WHERE regexp_full_match(regexp_replace(word, '[0-9]', ''), '[\pL\p{Nl}\p{No}]+')
    AND word NOT IN (SELECT word FROM word_list_load WHERE list_name <> 'english')
