-- The ten tokens of each source that are frequent there and rare among sources.
WITH counts AS ({{word_counts_per_source}}),
scored AS (
  SELECT source, word, n, n * ln((SELECT count(DISTINCT source) FROM counts)::DOUBLE / d) AS score
  FROM counts JOIN (SELECT word, count(*) AS d FROM counts GROUP BY word) USING (word)
)
SELECT source, CAST(rank AS INTEGER) AS rank, word, n, score FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY round(score, 6) DESC, word) AS rank FROM scored
) WHERE rank <= 10
