SELECT message_id, feature_name, occurrences * idf AS tfidf,
    tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY message_id)) AS normalized
FROM training_counts JOIN fitted_features USING (feature_name)
