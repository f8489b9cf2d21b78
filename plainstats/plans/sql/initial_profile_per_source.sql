-- Occurrences, distinct tokens and mean length per source and first code point.
SELECT source, substring(word, 1, 1) AS initial, count(*) AS n_tokens, count(DISTINCT word) AS n_words,
       avg(length(word)) AS avg_length
FROM {{text_tokens}} GROUP BY source, substring(word, 1, 1)
