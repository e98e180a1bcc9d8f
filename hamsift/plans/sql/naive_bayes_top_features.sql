SELECT if(is_spam = 1, 'spam', 'ham') AS side,
    (row_number() OVER (PARTITION BY is_spam ORDER BY log_prob DESC, feature_name))::INT AS place,
    feature_name, log_prob
FROM naive_bayes_model
QUALIFY place <= 10
