-- Tokens occurring exactly once, and distinct tokens, per source.
SELECT source, count(*) FILTER (WHERE n = 1) AS n_hapax, count(*) AS n_words
FROM {{word_counts_per_source}} GROUP BY source
