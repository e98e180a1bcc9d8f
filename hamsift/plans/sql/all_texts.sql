-- Every text that is tokenised: the messages of all tables, their pieces, and the listed words.
WITH whole AS (
    SELECT message AS text FROM messages
    UNION SELECT message FROM holdout_messages
    UNION SELECT message FROM message_updates
    UNION SELECT message FROM incoming_messages
)
SELECT text FROM whole WHERE text IS NOT NULL
UNION SELECT unnest(regexp_extract_all(text || ' ' || lower(text), '[\pL\pN_$£€]+')) FROM whole
UNION SELECT word FROM word_lists
