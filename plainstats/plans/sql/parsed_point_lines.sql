-- Every non-blank point line parsed: numbers (null when a field is not a number) and a reason.
SELECT file, line_no, line,
       CASE WHEN list_bool_and(list_transform(v, lambda x: x IS NOT NULL)) THEN v END AS features,
       CASE WHEN NOT list_bool_and(list_transform(v, lambda x: x IS NOT NULL)) THEN 'number'
            WHEN len(v) <> 8 THEN 'width' END AS reason
FROM (
  SELECT file, line_no, line,
         list_transform(string_split(clean, CASE WHEN file LIKE '%.txt' THEN ' ' ELSE ',' END),
           lambda f: CASE WHEN regexp_full_match(regexp_replace(trim(f), '^"(.*)"$', '\1'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           AND isfinite(TRY_CAST(regexp_replace(trim(f), '^"(.*)"$', '\1') AS DOUBLE))
                          THEN TRY_CAST(regexp_replace(trim(f), '^"(.*)"$', '\1') AS DOUBLE) END) AS v
  FROM (SELECT file, line_no, line, regexp_replace(line, '\r$', '') AS clean FROM point_lines)
  WHERE NOT regexp_full_match(clean, '[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
)
