WITH measured AS (
    SELECT model_name, tp / nullif(tp + fp, 0) AS p, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f,
        accuracy
    FROM model_outcomes
    WHERE model_name NOT IN ('logistic_regression', 'transformer')
), apart AS (
    SELECT *, (max(p) OVER () - p) ** 2 + (max(f) OVER () - f) ** 2
        + (max(accuracy) OVER () - accuracy) ** 2 AS gap
    FROM measured
), listed AS (
    SELECT *, gap IS NOT NULL AND row_number() OVER (ORDER BY gap NULLS LAST, model_name) <= 3
        AS shortlisted
    FROM apart
)
SELECT model_name, coalesce(p, 'NaN') AS spam_precision, coalesce(f, 'NaN') AS spam_f1, accuracy,
    coalesce(gap, 'NaN') AS distance, shortlisted,
    shortlisted AND row_number()
        OVER (ORDER BY shortlisted DESC, p DESC, f DESC, accuracy DESC, model_name) = 1 AS is_best
FROM listed
