SELECT is_spam, class_rows, class_rows / sum(class_rows) OVER () AS class_share,
    sum(class_rows) OVER () / (count(*) OVER () * class_rows) AS weight
FROM (SELECT is_spam, count(*) AS class_rows FROM dedupe_messages GROUP BY is_spam)
