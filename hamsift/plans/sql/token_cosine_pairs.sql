SELECT a.token AS token_a, b.token AS token_b,
    list_cosine_similarity(a.vector, b.vector) AS similarity
FROM complete_token_vectors a JOIN complete_token_vectors b ON a.token < b.token
WHERE NOT a.is_zero AND NOT b.is_zero AND similarity >= 0.8
