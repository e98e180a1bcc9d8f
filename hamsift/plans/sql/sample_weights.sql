SELECT message_id, is_spam,
    count(*) OVER () / (count(DISTINCT is_spam) OVER () * count(*) OVER (PARTITION BY is_spam))
        AS weight
FROM usable_messages
