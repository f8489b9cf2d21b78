-- For each token: number of sources holding it and total occurrences.
SELECT word, count(*) AS n_sources, sum(n)::BIGINT AS n FROM {{word_counts_per_source}} GROUP BY word
