SELECT word, stem, count(*) AS occurrences
FROM (SELECT unnest(words) AS word, unnest(tokens) AS stem FROM message_tokens)
GROUP BY ALL
