-- Occurrences of every token per source, each (source, line_no) counted once.
SELECT source, word, count(*) AS n FROM {{text_tokens}} GROUP BY source, word
