-- Share of each source's occurrences at most five code points long.
SELECT source, count(*) AS n_tokens, count(*) FILTER (WHERE length(word) <= 5) AS n_short,
       count(*) FILTER (WHERE length(word) <= 5) / count(*) AS share
FROM {{text_tokens}} GROUP BY source
