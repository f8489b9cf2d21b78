-- The ten most frequent tokens of each source; ties by token ascending.
SELECT source, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT source, word, n, row_number() OVER (PARTITION BY source ORDER BY n DESC, word) AS rank
  FROM {{word_counts_per_source}}
) WHERE rank <= 10
