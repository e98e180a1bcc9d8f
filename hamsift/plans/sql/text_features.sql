SELECT digest, 'TF-IDF__' || term AS feature_name, occurrences FROM text_terms
UNION ALL
SELECT * FROM (
    SELECT md5(text), 'Custom TF-IDF__'
        || unnest(['[CURRENCY]', '[NUMBER]', '[CURRENCY_OR_NUMBER]']),
        unnest([currency_count, number_count, currency_count + number_count]) AS matches
    FROM text_matches)
WHERE matches > 0
