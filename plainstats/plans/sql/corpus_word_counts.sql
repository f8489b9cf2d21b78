-- Occurrences of every token across all sources.
SELECT word, count(*) AS n FROM {{text_tokens}} GROUP BY word
