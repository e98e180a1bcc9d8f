WITH known AS (
    SELECT token, token_id FROM model_vocabulary WHERE NOT is_special
), listed AS MATERIALIZED (
    SELECT md5(text) AS digest, regexp_extract_all(text, '[\pL\pN_$£€]+') AS pieces FROM all_texts
), cut AS (
    SELECT digest, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM listed
), candidates AS (
    SELECT text AS piece, coalesce(tokens[1], text) AS candidate FROM text_tokens
), options AS (
    SELECT piece, if(candidate IN (SELECT token FROM known), [candidate], [
        if(currency_count > 0, '[CURRENCY]', NULL),
        if(number_count > 0, '[NUMBER]', NULL),
        if(currency_count + number_count > 0, '[CURRENCY_OR_NUMBER]', NULL)]) AS tokens
    FROM candidates LEFT JOIN text_matches ON text = candidate
), emitted AS (
    SELECT digest, list(token ORDER BY place, turn) AS tokens,
        list(token_id ORDER BY place, turn) AS ids
    FROM cut
    JOIN (SELECT piece, generate_subscripts(tokens, 1) AS turn, unnest(tokens) AS token
        FROM options) USING (piece)
    JOIN known USING (token)
    GROUP BY digest
)
SELECT text, coalesce(tokens, []) AS tokens,
    [special['[CLS]']] || coalesce(ids, [])[:126] || [special['[SEP]']] AS sequence,
    special['[PAD]'] AS padding
FROM all_texts LEFT JOIN emitted ON digest = md5(text),
    (SELECT map(list(token), list(token_id)) AS special FROM model_vocabulary WHERE token LIKE '[%')
