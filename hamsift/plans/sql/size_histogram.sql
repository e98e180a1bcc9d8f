WITH ranges AS (
    SELECT kind, is_spam, min(size) AS low, max(size) - min(size) AS span, ceil(greatest(
        log2(count(*)) + 1,
        span * round(cbrt(count(*)), 12)
            / nullif(2 * (quantile_cont(size, 0.75) - quantile_cont(size, 0.25)), 0)
    ))::BIGINT AS bins
    FROM usable_messages
    GROUP BY kind, is_spam
), placed AS (
    SELECT r.*, if(span = 0, 0, least((size - low) * bins // span, bins - 1))::INT AS bin_no
    FROM usable_messages m JOIN ranges r ON m.kind IS NOT DISTINCT
        FROM r.kind AND m.is_spam = r.is_spam
)
SELECT kind, is_spam, bin_no,
    if(span = 0, low - 0.5, low + bin_no * span / bins) AS bin_start,
    if(span = 0, low + 0.5, low + (bin_no + 1) * span / bins) AS bin_end,
    count(*) AS bin_rows
FROM placed
GROUP BY ALL
