-- Occurrences of every token per source and UTC day of writing time.
SELECT to_timestamp(floor(epoch(written_at) / 86400) * 86400) AS period_start, source, word, count(*) AS n
FROM (
  SELECT source, written_at, unnest(regexp_split_to_array(text, '[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
  FROM (SELECT DISTINCT source, line_no, text, written_at FROM text_lines)
) WHERE word <> ''
GROUP BY ALL
