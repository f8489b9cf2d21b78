-- Mean token length per source and first code point, over all occurrences.
SELECT source, substring(word, 1, 1) AS initial, avg(length(word)) AS avg_length
FROM {{text_tokens}} GROUP BY source, substring(word, 1, 1)
