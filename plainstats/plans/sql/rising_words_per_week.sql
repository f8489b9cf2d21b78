-- The ten tokens of each week whose share rose most over all weeks before.
WITH tokens AS (
  SELECT CAST(date_trunc('week', written_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
         unnest(regexp_split_to_array(text, '[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
  FROM (SELECT DISTINCT source, line_no, text, written_at FROM text_lines)
), counts AS (
  SELECT week_start, word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY ALL
), weeks AS (
  SELECT week_start, sum(n) AS n_all, sum(sum(n)) OVER (ORDER BY week_start) - sum(n) AS m_all FROM counts GROUP BY 1
), both_counts AS (
  SELECT week_start, word, n::DOUBLE AS n, (sum(n) OVER (PARTITION BY word ORDER BY week_start) - n)::DOUBLE AS m FROM counts
), scored AS (
  SELECT week_start, word, n, m,
         2 * (n * ln(n / (n_all * (n + m) / (n_all + m_all)))
              + CASE WHEN m > 0 THEN m * ln(m / (m_all * (n + m) / (n_all + m_all))) ELSE 0 END) AS score
  FROM both_counts JOIN weeks USING (week_start) WHERE m_all > 0 AND n / n_all > m / m_all
)
SELECT week_start, CAST(rank AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n, CAST(m AS BIGINT) AS n_before, score FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY round(score, 6) DESC, word) AS rank FROM scored
) WHERE rank <= 10
