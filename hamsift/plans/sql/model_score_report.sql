WITH steps AS (
    SELECT model_name,
        spam_precision * (spam_recall - lag(spam_recall, 1, 0)
            OVER (PARTITION BY model_name ORDER BY point_no)) AS area
    FROM precision_recall_curve
)
SELECT o.*, coalesce(1.25 * tp / nullif(1.25 * tp + 0.25 * fn + fp, 0), 0)::DOUBLE AS spam_f05,
    (SELECT sum(area) FROM steps s WHERE s.model_name = o.model_name) AS average_precision
FROM model_outcomes o
