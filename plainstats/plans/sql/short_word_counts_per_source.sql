-- Occurrences per source of tokens at most five code points long.
SELECT source, word, count(*) AS n FROM {{text_tokens}} WHERE length(word) <= 5 GROUP BY source, word
