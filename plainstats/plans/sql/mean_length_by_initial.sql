-- Mean token length and occurrences per first code point over all sources.
SELECT substring(word, 1, 1) AS initial, avg(length(word)) AS avg_length, count(*) AS n_tokens
FROM {{text_tokens}} GROUP BY substring(word, 1, 1)
