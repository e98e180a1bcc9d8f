SELECT kind,
    count(*) AS total_rows,
    count(*) FILTER (is_spam = 0) AS ham_rows,
    count(*) FILTER (is_spam = 1) AS spam_rows,
    count(*) FILTER (is_spam = 0 AND is_duplicate) AS ham_duplicates,
    count(*) FILTER (is_spam = 1 AND is_duplicate) AS spam_duplicates,
    count(*) FILTER (NOT is_duplicate) AS unique_rows,
    count(*) FILTER (is_english) AS english_rows,
    count(*) FILTER (NOT is_english) AS other_rows,
    avg(size) AS mean_words,
    max(size)::INT AS max_words
FROM usable_messages JOIN duplicate_flags USING (message_id) JOIN english_flags USING (message_id)
GROUP BY kind
