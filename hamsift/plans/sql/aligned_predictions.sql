WITH logged AS (
    SELECT DISTINCT *, if(len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2]),
        logits[2]::DOUBLE - logits[1]::DOUBLE, NULL) AS gap
    FROM model_outputs
), cleaned AS (
    SELECT model_name, message_id, is_spam,
        if(predicted IN (0, 1), predicted, (gap > 0)::INT) AS predicted,
        if(isfinite(probability) AND probability BETWEEN 0 AND 1,
            probability, 1 / (1 + exp(-gap))) AS probability,
        if(isfinite(margin), margin, NULL) AS margin
    FROM logged JOIN holdout_messages USING (message_id)
    WHERE is_spam IN (0, 1)
)
SELECT *, CASE
    WHEN count(probability) OVER (PARTITION BY model_name) > 0 THEN probability
    WHEN count(margin) OVER (PARTITION BY model_name) > 0 THEN margin
    ELSE predicted END AS score
FROM cleaned
WHERE predicted IS NOT NULL
