-- Every token occurrence of every distinct line: source, line_no, word.
SELECT source, line_no, word FROM (
  SELECT source, line_no, unnest(regexp_split_to_array(text, '[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
  FROM (SELECT DISTINCT source, line_no, text FROM text_lines)
) WHERE word <> ''
