SELECT list_name, lowered AS word, count(*) AS entries
FROM word_lists JOIN lowered_texts ON text = word
WHERE list_name IN ('names', 'stopwords', 'english')
GROUP BY list_name, lowered
