-- Extract lines with other than 11 fields, or else with an unusable salary.
SELECT file, line_no, reason FROM (
  SELECT file, line_no,
         CASE WHEN len(f) <> 11 THEN 'fields'
              WHEN f[11] <> '' AND NOT coalesce(regexp_full_match(f[11], '-?[0-9]+') AND TRY_CAST(f[11] AS INTEGER) IS NOT NULL, false)
              THEN 'salary' END AS reason
  FROM (SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f,
               regexp_replace(line, '\r$', '') AS clean FROM staff_lines)
  WHERE trim(replace(clean, chr(9), ' ')) <> ''
) WHERE reason IS NOT NULL
