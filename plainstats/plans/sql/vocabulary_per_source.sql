-- Distinct tokens and occurrences of every source, zeros for sources without tokens.
SELECT s.source, coalesce(count(c.word), 0)::BIGINT AS n_words, coalesce(sum(c.n), 0)::BIGINT AS n_tokens
FROM (SELECT DISTINCT source FROM text_lines) s LEFT JOIN {{word_counts_per_source}} c ON s.source = c.source
GROUP BY s.source
