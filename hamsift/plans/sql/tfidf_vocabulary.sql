SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, doc_freq,
    ln((1 + n) / (1 + doc_freq)) + 1 AS idf
FROM (
    SELECT term, count(*) AS doc_freq, (SELECT count(*) FROM dedupe_messages) AS n
    FROM dedupe_messages JOIN term_counts USING (message_id)
    GROUP BY term)
WHERE 1000 * doc_freq >= n AND 2 * doc_freq <= n
