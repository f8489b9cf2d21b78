-- Mean token length of each source over all occurrences.
SELECT source, avg(length(word)) AS avg_length FROM {{text_tokens}} GROUP BY source
