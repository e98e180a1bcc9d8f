WITH pieces AS (
    SELECT message_id, unnest(regexp_split_to_array(lowered, '[\t-\r\x1c-\x1f\x85\pZ]+')) AS piece
    FROM messages JOIN lowered_texts ON text = message
), judged AS (
    SELECT message_id, regexp_full_match(piece, '\pL+') AS is_word,
        piece IN (SELECT word FROM word_list_load WHERE list_name = 'english') AS is_listed
    FROM pieces
)
SELECT message_id, (count(*) FILTER (is_word))::INT AS letter_words,
    (count(*) FILTER (is_word AND is_listed))::INT AS english_words,
    100 * english_words > 67 * letter_words AS is_english
FROM judged
GROUP BY message_id
