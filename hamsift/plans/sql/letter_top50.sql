SELECT kind,
    (row_number() OVER (PARTITION BY kind ORDER BY occurrences DESC, letter))::INT AS place,
    letter, occurrences
FROM (
    SELECT kind, lower(replace(found, 'İ', 'i' || chr(775))) AS letter, count(*) AS occurrences
    FROM (SELECT kind, unnest(regexp_extract_all(message, '\pL')) AS found FROM messages)
    GROUP BY ALL)
QUALIFY place <= 50
