-- Neighbouring tokens of a line, with their count against what their words' counts let expect.
WITH parts AS (
  SELECT list_filter(regexp_split_to_array(text, '[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda w: w <> '') AS w
  FROM (SELECT DISTINCT source, line_no, text FROM text_lines)
), pairs AS (
  SELECT w[i] AS first_word, w[i + 1] AS second_word, count(*) AS n
  FROM (SELECT w, unnest(range(1, len(w))) AS i FROM parts) GROUP BY ALL
)
SELECT first_word, second_word, n,
       n::DOUBLE * (SELECT sum(n) FROM pairs)::DOUBLE / (f::DOUBLE * s::DOUBLE) AS lift
FROM pairs
JOIN (SELECT first_word, sum(n) AS f FROM pairs GROUP BY 1) USING (first_word)
JOIN (SELECT second_word, sum(n) AS s FROM pairs GROUP BY 1) USING (second_word)
