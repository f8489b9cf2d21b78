-- Every token occurrence with its 1-based position in its line.
SELECT source, line_no, CAST(pos AS INTEGER) AS pos, word, substring(word, 1, 1) AS initial,
       CAST(length(word) AS INTEGER) AS word_length
FROM (
  SELECT source, line_no, unnest(t) AS word, unnest(range(1, len(t) + 1)) AS pos
  FROM (SELECT source, line_no,
               list_filter(regexp_split_to_array(text, '[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: x <> '') AS t
        FROM (SELECT DISTINCT source, line_no, text FROM text_lines))
)
