-- Token occurrences per source and length.
SELECT source, CAST(length(word) AS INTEGER) AS word_length, count(*) AS n
FROM {{text_tokens}} GROUP BY source, length(word)
