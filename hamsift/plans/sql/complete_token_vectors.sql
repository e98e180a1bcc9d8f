SELECT token, embedding::DOUBLE[] AS vector,
    list_max(list_transform(embedding, lambda x: abs(x))) = 0 AS is_zero
FROM token_vectors
WHERE len(embedding) = 128 AND len(list_filter(embedding, lambda x: isfinite(x))) = 128
