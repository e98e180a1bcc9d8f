SELECT 'TF-IDF__' || term AS feature_name, idf FROM tfidf_vocabulary
UNION ALL SELECT 'Custom TF-IDF__' || detector, idf FROM detector_selection WHERE selected
