-- Lines, blank lines and tokens of each source.
WITH lines AS (SELECT DISTINCT source, line_no, text FROM text_lines),
toks AS (SELECT source, count(*) AS n_tokens FROM {{text_tokens}} GROUP BY source)
SELECT l.source, count(*) AS n_lines,
       count(*) FILTER (WHERE text IS NULL OR regexp_full_match(text, '[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') OR text = '') AS n_blank,
       coalesce(max(t.n_tokens), 0)::BIGINT AS n_tokens
FROM lines l LEFT JOIN toks t ON l.source = t.source GROUP BY l.source
