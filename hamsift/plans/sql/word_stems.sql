-- Porter's steps as regular expressions. A leading y is a consonant and is written Y meanwhile.
WITH start AS MATERIALIZED (
    SELECT DISTINCT word, regexp_replace(word, '^y', 'Y') AS w FROM text_words
), plural AS MATERIALIZED (
    SELECT word, CASE
        WHEN w LIKE '_ies' THEN w[:-2]
        WHEN regexp_matches(w, '(sses|ies)$') THEN w[:-3]
        ELSE regexp_replace(w, '([^s])s$', '\1') END AS w
    FROM start
), tense AS MATERIALIZED (
    SELECT word, CASE
        WHEN w LIKE '_ied' THEN w[:-2]
        WHEN w LIKE '%ied' THEN w[:-3]
        WHEN w LIKE '%eed' THEN regexp_replace(w, '^([^aeiouy]*[aeiouy][aeiou]*[^aeiou].*ee)d$',
            '\1')
        WHEN base = w OR NOT regexp_matches(base, '[aeiouy]') THEN w
        WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
        WHEN base[-1] = base[-2] AND NOT regexp_matches(base, '([aeiou]|[aeiou]yy)$')
            THEN if(base[-1] IN ('l', 's', 'z'), base, base[:-2])
        WHEN regexp_full_match(base, '[^aeiouy]+[aeiouy][^aeiouwxy]|[aeiou][^aeiou]') THEN base
            || 'e'
        ELSE base END AS w
    FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS base FROM plural)
), final_y AS MATERIALIZED (
    SELECT word, regexp_replace(
        regexp_replace(w, '(.[^aeiouy]|[aeiou]y)y$', '\1i'),
        '^([^aeiouy]*[aeiouy][aeiou]*[^aeiou].*al)li$', '\1') AS w
    FROM tense
), double_suffix AS MATERIALIZED (
    SELECT word, CASE
        WHEN w LIKE '%logi' THEN regexp_replace(w, '^([^aeiouy]*[aeiouy][aeiou]*[^aeiou].*og)i$',
            '\1')
        WHEN suffix <> '' AND regexp_matches(w[:-length(suffix) - 1],
            '^[^aeiouy]*[aeiouy][aeiou]*[^aeiou]')
            THEN w[:-length(suffix) - 1] || shorter[suffix]
        ELSE w END AS w
    FROM (
        SELECT *, MAP {
            'ational': 'ate', 'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'izer': 'ize',
            'bli': 'ble', 'alli': 'al', 'entli': 'ent', 'eli': 'e', 'ousli': 'ous',
            'ization': 'ize', 'ation': 'ate', 'ator': 'ate', 'alism': 'al', 'iveness': 'ive',
            'fulness': 'ful', 'ousness': 'ous', 'aliti': 'al', 'iviti': 'ive', 'biliti': 'ble',
            'fulli': 'ful'
        } AS shorter,
        regexp_extract(w, '(ational|tional|enci|anci|izer|bli|alli|entli|eli|ousli|ization|ation|'
            || 'ator|alism|iveness|fulness|ousness|aliti|iviti|biliti|fulli)$') AS suffix
        FROM final_y)
), derived_suffix AS MATERIALIZED (
    SELECT word, regexp_replace(
        w, '^([^aeiouy]*[aeiouy][aeiou]*[^aeiou].*?)(?:(ic)(?:ate|iti|al)|(al)ize|ative|ful|ness)$',
        '\1\2\3') AS w
    FROM double_suffix
), last_suffix AS MATERIALIZED (
    SELECT word, if(regexp_matches(base, '^(?:[^aeiouy]*[aeiouy][aeiou]*[^aeiou]){2}'), base, w)
        AS w
    FROM (
        SELECT *, regexp_replace(w, '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|([st])ion|'
            || 'ou|ism|ate|iti|ous|ive|ize)$', '\1') AS base
        FROM derived_suffix)
), final_e AS MATERIALIZED (
    SELECT word, CASE
        WHEN regexp_full_match(w, '([^aeiouy]+[aeiouy][^aeiouwxy]|[aeiou][^aeiou])e') THEN w
        ELSE regexp_replace(w, '^([^aeiouy]*[aeiouy][aeiou]*[^aeiou].*)e$', '\1') END AS w
    FROM last_suffix
)
SELECT word, CASE
    WHEN length(word) <= 2 THEN word
    WHEN word IN ('sky', 'news', 'howe', 'proceed', 'exceed', 'succeed') THEN word
    WHEN regexp_full_match(word, '(inning|outing|canning)s?') THEN rtrim(word, 's')
    WHEN word = 'skies' THEN 'sky'
    WHEN word IN ('dying', 'lying', 'tying') THEN word[1] || 'ie'
    WHEN w LIKE '%ll' AND regexp_matches(w, '^(?:[^aeiouy]*[aeiouy][aeiou]*[^aeiou]){2}')
        THEN replace(w[:-2], 'Y', 'y')
    ELSE replace(w, 'Y', 'y') END AS stem
FROM final_e
