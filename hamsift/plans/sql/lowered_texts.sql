-- DuckDB lower-cases character by character, so İ and the final sigma are handled first.
WITH rule AS (
    SELECT '([' || cased || '][' || ignored || ']*)Σ([' || ignored || ']*(?:[^' || cased || ignored
        || ']|$))' AS sigma
    FROM (SELECT '\p{Lu}\p{Ll}\p{Lt}' AS cased, '\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·‘’' AS ignored)
)
SELECT text, lower(replace(
    CASE WHEN contains(text, 'Σ')
        THEN regexp_replace(regexp_replace(text, sigma, '\1ς\2', 'g'), sigma, '\1ς\2', 'g')
        ELSE text END,
    'İ', 'i' || chr(775))) AS lowered
FROM all_texts, rule
